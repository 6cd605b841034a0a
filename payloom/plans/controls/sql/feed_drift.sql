WITH cells AS (
    SELECT CAST(date_trunc('week', posted_on) AS DATE) AS week_start,
        unnest(['currency', 'transaction_type', 'fraud_check_action', 'instructing_agent_fi',
                'amount_digits']) AS aspect,
        unnest([currency, transaction_type, fraud_check_action, instructing_agent_fi,
                CAST(length(CAST(CAST(floor(cents) AS BIGINT) AS VARCHAR)) AS VARCHAR)]) AS cell
    FROM valued WHERE posted_on IS NOT NULL
),
shares AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY aspect, week_start) AS payments,
        count(*) OVER (PARTITION BY aspect, week_start, cell) / payments
        - count(*) OVER (PARTITION BY aspect, cell) / count(*) OVER (PARTITION BY aspect) AS excess
    FROM cells
)
SELECT week_start, aspect, payments, sum(greatest(excess, 0)) AS shift,
    first(cell ORDER BY excess DESC, cell DESC NULLS LAST) AS grown_value
FROM shares GROUP BY week_start, aspect, payments
