WITH sides AS (
    SELECT debtor_account AS account, posted_on, cents AS sent, NULL AS got
    FROM valued WHERE proper_debtor
    UNION ALL
    SELECT creditor_account, posted_on, NULL, cents FROM valued WHERE proper_creditor
)
SELECT account, posted_on AS posting_date,
    count(sent) AS sent_count, CAST(coalesce(sum(sent), 0) AS DECIMAL(28, 2)) AS sent_amount,
    count(got) AS received_count, CAST(coalesce(sum(got), 0) AS DECIMAL(28, 2)) AS received_amount,
    CAST(sum(sent_amount) OVER last_30 AS DECIMAL(28, 2)) AS sent_30d,
    CAST(sum(received_amount) OVER last_30 AS DECIMAL(28, 2)) AS received_30d
FROM sides WHERE posted_on IS NOT NULL GROUP BY account, posted_on
WINDOW last_30 AS (PARTITION BY account ORDER BY posted_on - DATE '1970-01-01'
                   RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)
