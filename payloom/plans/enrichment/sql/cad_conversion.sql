WITH quotes AS (
    SELECT orig_curr_cd, epoch_us(execution_local_date_time) AS quoted_us, max(as_rate) AS quote
    FROM ledger_txns JOIN ledger_numbers ON written = txn_to_cad_rate
    WHERE as_rate > 0 AND execution_local_date_time IS NOT NULL
    GROUP BY ALL
)
SELECT r.report_id, r.currency,
    CAST(CASE WHEN r.currency = 'CAD' THEN 1 ELSE q.quote END AS DECIMAL(18, 6)) AS rate,
    TRY_CAST(round(CAST(r.cents AS DECIMAL(20, 2)) * rate, 2) AS DECIMAL(18, 2)) AS cad_amount
FROM single_reports r
ASOF LEFT JOIN quotes q ON q.orig_curr_cd = r.currency AND q.quoted_us <= r.accepted_us
