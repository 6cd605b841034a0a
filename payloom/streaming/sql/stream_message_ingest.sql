WITH bodies AS (
    SELECT DISTINCT msg_shard, msg_offset, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM report_messages
),
judged AS (
    SELECT *, body ->> 'acceptance_date_time' AS written,
        CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
             WHEN coalesce(json_type(body, '$.amount'), '') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN 'bad_amount'
             WHEN written IS NULL THEN 'ok'
             WHEN TRY_CAST(written AS TIMESTAMPTZ) IS NOT NULL AND regexp_full_match(written,
                 '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)') THEN 'ok'
             ELSE 'bad_time' END AS verdict,
        CASE WHEN verdict = 'ok' THEN body END AS good
    FROM bodies
)
SELECT msg_shard, msg_offset, verdict, good ->> 'src_txn_id' AS src_txn_id,
    CAST(good ->> 'acceptance_date_time' AS TIMESTAMPTZ) AS acceptance_date_time,
    CAST(good ->> 'amount' AS DOUBLE) AS amount, good ->> 'creditor_memo' AS creditor_memo
FROM judged
