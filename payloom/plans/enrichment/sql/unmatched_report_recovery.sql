SELECT r.report_id, l.txn_id AS l_txn_id, l.execution_local_date_time AS booked_at
FROM single_reports r
JOIN ledger_txns l ON l.account_key = r.account_key
JOIN ledger_numbers n ON n.written = l.orig_curr_amount AND n.as_money = r.cents
WHERE abs(epoch_us(l.execution_local_date_time) - r.accepted_us) <= 600000000
    AND NOT EXISTS (SELECT 1 FROM ledger_txns x WHERE x.source_transaction_id = r.match_key)
    AND NOT EXISTS (SELECT 1 FROM reports x WHERE x.match_key = l.source_transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY r.report_id
    ORDER BY abs(epoch_us(booked_at) - r.accepted_us), booked_at, l.txn_id NULLS LAST) = 1
