WITH flagged AS (SELECT account_key FROM payment_reports WHERE fraud_check_action = 'BLOCK'),
on_hold AS (
    SELECT account_key FROM flagged
    UNION
    SELECT sibling.amount_key
    FROM party_products own JOIN party_products sibling USING (ecif_composite_key)
    WHERE own.amount_key IN (SELECT account_key FROM flagged)
)
SELECT txn_id, account_key, processing_date, cad_equivalent_amt,
    CASE WHEN processing_date IS NULL OR processing_date >= DATE '2024-05-01' THEN 'live'
         WHEN account_key IN (SELECT account_key FROM on_hold) THEN 'held'
         ELSE 'archived' END AS state
FROM ledger_txns
