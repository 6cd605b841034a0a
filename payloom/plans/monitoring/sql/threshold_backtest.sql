WITH windows AS (SELECT unnest([1, 24, 72, 168]) AS window_hours),
totals AS (
    SELECT window_hours, debtor_id, fraud_check_action AS action,
        sum(cents) OVER (PARTITION BY window_hours, debtor_id ORDER BY accepted_us
            RANGE BETWEEN window_hours * 3600000000 - 1 PRECEDING AND CURRENT ROW) AS total
    FROM valued, windows WHERE debtor_id IS NOT NULL AND accepted_us IS NOT NULL
),
settings AS (
    SELECT window_hours, CAST(unnest(range(1000, 50001, 1000)) AS INTEGER) AS threshold FROM windows
)
SELECT window_hours, threshold, count(*) FILTER (total >= threshold) AS flagged,
    count(DISTINCT debtor_id) FILTER (total >= threshold) AS payers,
    count(*) FILTER (total >= threshold AND action IN ('HOLD', 'BLOCK')) AS caught,
    count(*) FILTER (total >= threshold AND action = 'ALLOW') AS false_alarms,
    count(*) FILTER (total < threshold AND action IN ('HOLD', 'BLOCK')) AS missed
FROM settings LEFT JOIN totals USING (window_hours) GROUP BY window_hours, threshold
