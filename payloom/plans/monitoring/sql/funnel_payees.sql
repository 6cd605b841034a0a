WITH weekly AS (
    SELECT *, CAST(date_trunc('week', posted_on) AS DATE) AS week_start,
        min(week_start) OVER (PARTITION BY creditor_id, debtor_id) AS first_week
    FROM valued WHERE debtor_id <> creditor_id AND posted_on IS NOT NULL
)
SELECT creditor_id, week_start,
    count(DISTINCT debtor_id) FILTER (week_start = first_week) AS new_payers,
    count(DISTINCT debtor_id) AS payers, CAST(sum(cents) AS DECIMAL(28, 2)) AS total_amount
FROM weekly GROUP BY creditor_id, week_start HAVING new_payers >= 5
