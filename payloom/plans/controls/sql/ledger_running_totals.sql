SELECT account_key, txn_id, execution_local_date_time,
    CASE cr_dr_code WHEN 'C' THEN as_money ELSE -as_money END AS signed_amount,
    CAST(sum(signed_amount) OVER (PARTITION BY account_key ORDER BY execution_local_date_time)
        AS DECIMAL(28, 2)) AS running_total
FROM ledger_txns JOIN ledger_numbers ON written = cad_equivalent_amt
WHERE account_key IS NOT NULL AND execution_local_date_time IS NOT NULL
    AND cr_dr_code IN ('C', 'D') AND as_money IS NOT NULL
