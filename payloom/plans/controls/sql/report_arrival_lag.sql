WITH lags AS (
    SELECT posted_on, epoch_us(received_at) - accepted_us AS waited_us,
        waited_us // 1000000 - CAST(waited_us % 1000000 < 0 AS INTEGER) AS waited
    FROM reports WHERE src_txn_id IS NOT NULL AND accepted_us IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY src_txn_id ORDER BY report_id) = 1
)
SELECT posted_on AS posting_date, count(*) AS payments,
    list(waited ORDER BY waited)[(count(*) + 1) // 2] AS median_lag,
    list(waited ORDER BY waited)[(99 * count(*) + 99) // 100] AS p99_lag, max(waited) AS max_lag,
    count(*) FILTER (waited > 86400) AS late, count(*) FILTER (waited < 0) AS early
FROM lags GROUP BY posted_on
