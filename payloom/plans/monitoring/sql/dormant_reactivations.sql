SELECT debtor_account, posted_on AS posting_date,
    lag(posted_on) OVER (PARTITION BY debtor_account ORDER BY posted_on) AS previous_date,
    CAST(posted_on - previous_date AS INTEGER) AS idle_days, count(*) AS payments,
    CAST(sum(cents) AS DECIMAL(28, 2)) AS total_amount
FROM valued WHERE proper_debtor AND posted_on IS NOT NULL
GROUP BY debtor_account, posted_on
QUALIFY idle_days >= 60
