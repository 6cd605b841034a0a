SELECT l.txn_id, l.orig_curr_cd AS currency, a.as_money AS amount, r.as_rate AS rate,
    c.as_money AS booked_cad,
    CASE WHEN rate > 0
         THEN TRY_CAST(round(CAST(amount AS DECIMAL(20, 2)) * rate, 2) AS DECIMAL(18, 2))
         END AS expected_cad,
    CASE WHEN rate IS NULL OR rate <= 0 THEN 'no_rate'
         WHEN currency = 'CAD' AND rate <> 1 THEN 'not_at_par'
         WHEN expected_cad IS NULL OR abs(CAST(booked_cad AS DECIMAL(20, 2)) - expected_cad) > 0.01
         THEN 'miscalculated' END AS reason
FROM ledger_txns l
JOIN ledger_numbers a ON a.written = l.orig_curr_amount
JOIN ledger_numbers c ON c.written = l.cad_equivalent_amt
LEFT JOIN ledger_numbers r ON r.written = l.txn_to_cad_rate
WHERE amount IS NOT NULL AND booked_cad IS NOT NULL AND reason IS NOT NULL
