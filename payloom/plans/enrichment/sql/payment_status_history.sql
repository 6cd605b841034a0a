WITH marked AS (
    SELECT *, row_number() OVER arrival = 1
        OR payment_status IS DISTINCT FROM lag(payment_status) OVER arrival AS opens
    FROM single_reports WHERE src_txn_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY src_txn_id ORDER BY received_at, report_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY src_txn_id ORDER BY received_at, report_id) AS nth
    FROM marked
)
SELECT src_txn_id, CAST(nth AS INTEGER) AS version, payment_status, min(received_at) AS valid_from,
    lead(min(received_at)) OVER (PARTITION BY src_txn_id ORDER BY nth) AS valid_to,
    count(*) AS reports
FROM numbered GROUP BY src_txn_id, nth, payment_status
