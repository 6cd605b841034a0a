SELECT p.src_txn_id, count(*) AS bookings, p.cents AS reported,
    CAST(CASE WHEN bool_and(as_money IS NOT NULL) THEN sum(as_money) END AS DECIMAL(28, 2))
        AS booked,
    CAST(booked - reported AS DECIMAL(28, 2)) AS difference,
    coalesce(bool_or(l.orig_curr_cd <> p.currency), false) AS currency_differs
FROM latest_reports p
JOIN ledger_txns l ON l.source_transaction_id = p.match_key
LEFT JOIN ledger_numbers ON written = l.orig_curr_amount
GROUP BY p.src_txn_id, p.cents
HAVING difference IS NULL OR difference <> 0 OR currency_differs
