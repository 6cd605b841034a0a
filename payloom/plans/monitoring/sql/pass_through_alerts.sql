WITH transfers AS (
    SELECT * FROM valued WHERE proper_debtor AND proper_creditor
        AND debtor_account <> creditor_account
)
SELECT p.src_txn_id, p.debtor_account, p.cents AS amount, count(*) AS inflows,
    CAST(sum(i.cents) AS DECIMAL(28, 2)) AS inflow_amount
FROM transfers p
JOIN transfers i ON i.creditor_account = p.debtor_account
    AND p.accepted_us - i.accepted_us BETWEEN 1 AND 86400000000
WHERE p.cents >= 1000
GROUP BY p.src_txn_id, p.debtor_account, p.cents
HAVING p.cents BETWEEN 0.8 * inflow_amount AND inflow_amount
