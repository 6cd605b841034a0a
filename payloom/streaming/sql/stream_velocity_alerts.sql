WITH placed AS (
    SELECT *, epoch(time_bucket(INTERVAL 10 MINUTE, make_timestamp(accepted_us))) AS latest_start,
        unnest([0, 600, 1200]) AS seconds_back
    FROM reports WHERE debtor_id IS NOT NULL AND accepted_us IS NOT NULL
)
SELECT debtor_id, to_timestamp(latest_start - seconds_back) AS window_start,
    count(DISTINCT src_txn_id) AS payments
FROM placed GROUP BY 1, 2 HAVING payments >= 5
