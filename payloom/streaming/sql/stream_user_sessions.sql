WITH gaps AS (
    SELECT *, epoch_us(execution_local_date_time) AS booked_us,
        booked_us - lag(booked_us) OVER (PARTITION BY user_id ORDER BY booked_us) AS gap
    FROM ledger_txns WHERE user_id IS NOT NULL AND execution_local_date_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY booked_us)
        AS nth
    FROM gaps
)
SELECT user_id, min(execution_local_date_time) AS started_at,
    max(execution_local_date_time) AS ended_at, count(*) AS bookings,
    count(*) FILTER (cr_dr_code = 'D') AS debits, count(DISTINCT ip_address) AS addresses
FROM numbered GROUP BY user_id, nth
