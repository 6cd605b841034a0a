SELECT src_txn_id, lag(src_txn_id) OVER alike AS previous_txn_id, cents AS amount,
    (accepted_us - lag(accepted_us) OVER alike) // 1000000 AS gap_seconds
FROM valued
WHERE proper_debtor AND proper_creditor AND currency IS NOT NULL AND accepted_us IS NOT NULL
WINDOW alike AS (
    PARTITION BY debtor_account, creditor_account, currency, cents ORDER BY accepted_us, src_txn_id)
QUALIFY accepted_us - lag(accepted_us) OVER alike <= 300000000
