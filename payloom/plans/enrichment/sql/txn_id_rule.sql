SELECT report_id, record_id AS txn_id, record_id AS source_transaction_id, direction AS cr_dr_code
FROM reports
