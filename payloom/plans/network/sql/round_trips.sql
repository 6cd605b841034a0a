WITH RECURSIVE transfers AS (
    SELECT * FROM valued WHERE debtor_id <> creditor_id AND accepted_us IS NOT NULL
),
paths(src_txn_id, opener, opened_us, payers, payee, carried, arrived) AS (
    SELECT src_txn_id, debtor_id, accepted_us, [debtor_id], creditor_id, cents, acceptance_date_time
    FROM transfers WHERE cents >= 1000
    UNION ALL
    SELECT p.src_txn_id, p.opener, p.opened_us, list_append(p.payers, t.debtor_id), t.creditor_id,
        t.cents, t.acceptance_date_time
    FROM paths p JOIN transfers t ON t.debtor_id = p.payee
    WHERE len(p.payers) < 4 AND NOT list_contains(p.payers, t.debtor_id)
        AND t.acceptance_date_time > p.arrived AND t.accepted_us - p.opened_us <= 259200000000
        AND t.cents BETWEEN 0.9 * CAST(p.carried AS DECIMAL(28, 2)) AND p.carried
)
SELECT src_txn_id, opener AS debtor_id, CAST(min(len(payers)) AS INTEGER) AS legs,
    min(arrived) AS closed_at
FROM paths WHERE payee = opener GROUP BY src_txn_id, opener
