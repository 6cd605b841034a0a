SELECT report_id, record_id AS source_transaction_id FROM reports
