WITH gaps AS (
    SELECT *, accepted_us - lag(accepted_us) OVER (PARTITION BY debtor_id ORDER BY accepted_us)
        AS gap
    FROM valued
    WHERE debtor_id IS NOT NULL AND accepted_us IS NOT NULL AND cents >= 9000 AND cents < 10000
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 259200000000)
        OVER (PARTITION BY debtor_id ORDER BY accepted_us) AS nth
    FROM gaps
)
SELECT debtor_id, min(acceptance_date_time) AS started_at, max(acceptance_date_time) AS ended_at,
    count(*) AS payments, CAST(sum(cents) AS DECIMAL(28, 2)) AS total_amount,
    count(DISTINCT creditor_id) AS payees
FROM numbered GROUP BY debtor_id, nth HAVING count(*) >= 3
