SELECT r.report_id, r.match_key, l.txn_id AS l_txn_id, l.execution_local_date_time AS booked_at
FROM reports r
LEFT JOIN ledger_txns l ON l.source_transaction_id = r.match_key
    AND abs(epoch_us(l.execution_local_date_time) - epoch_us(r.received_at)) <= 86400000000
