WITH chained AS (
    SELECT *, lag(report_id) OVER (PARTITION BY src_txn_id ORDER BY received_at, report_id) AS prior
    FROM single_reports WHERE src_txn_id IS NOT NULL
)
SELECT r.src_txn_id, r.report_id, p.report_id AS previous_report_id,
    concat_ws(',',
        CASE WHEN r.amount IS DISTINCT FROM p.amount THEN 'amount' END,
        CASE WHEN r.creditor_account IS DISTINCT FROM p.creditor_account
             THEN 'creditor_account' END,
        CASE WHEN r.accepted_us IS DISTINCT FROM p.accepted_us THEN 'acceptance_date_time' END
    ) AS changed,
    coalesce(p.payment_status NOT IN ('PENDING', 'ACCEPTED'), false) AS after_final,
    p.amount AS previous_amount, p.creditor_account AS previous_creditor_account,
    p.acceptance_date_time AS previous_acceptance_date_time,
    r.amount, r.creditor_account, r.acceptance_date_time
FROM chained r JOIN single_reports p ON p.report_id = r.prior
WHERE changed <> ''
