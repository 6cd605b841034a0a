WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM report_messages
),
arrivals AS (
    SELECT src_txn_id, 'report' AS origin, received_at AS arrived_at, payment_status, amount,
        report_id AS major, 0 AS minor
    FROM payment_reports WHERE src_txn_id IS NOT NULL
    UNION ALL
    SELECT body ->> 'src_txn_id', 'message', published_at, body ->> 'payment_status',
        CAST(body ->> 'amount' AS DOUBLE), msg_shard, msg_offset
    FROM bodies
    WHERE json_type(body, '$.src_txn_id') = 'VARCHAR'
        AND json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT src_txn_id, origin, arrived_at, payment_status, amount,
    bool_or(origin = 'report') OVER (PARTITION BY src_txn_id) AS in_feed
FROM arrivals
QUALIFY row_number() OVER (
    PARTITION BY src_txn_id ORDER BY arrived_at DESC, origin DESC, major DESC, minor DESC) = 1
