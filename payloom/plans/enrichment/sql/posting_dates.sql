SELECT report_id, posted_on AS posting_date, DATE '2024-07-01' AS processing_date,
    strftime(make_timestamp(accepted_us), '%Y-%m-%d') AS utc_txn_date,
    strftime(make_timestamp(accepted_us), '%H:%M:%S') AS utc_txn_time
FROM reports
