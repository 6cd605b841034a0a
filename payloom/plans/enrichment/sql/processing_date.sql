SELECT report_id, DATE '2024-07-01' AS processing_date FROM reports
