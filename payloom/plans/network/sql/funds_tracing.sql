WITH RECURSIVE transfers AS (
    SELECT * FROM valued
    WHERE proper_debtor AND proper_creditor AND debtor_account <> creditor_account
        AND accepted_us IS NOT NULL
),
chains(account, steps, arrived) AS (
    SELECT creditor_account, 0, acceptance_date_time FROM transfers
        WHERE fraud_check_action = 'BLOCK'
    UNION
    SELECT t.creditor_account, c.steps + 1, t.acceptance_date_time
    FROM chains c JOIN transfers t ON t.debtor_account = c.account
    WHERE t.acceptance_date_time > c.arrived AND c.steps < 4
)
SELECT account, min(steps) AS hops, min(arrived) AS reached_at FROM chains GROUP BY account
