WITH first_load AS (
    SELECT * FROM reports WHERE src_txn_id IS NOT NULL AND received_on < DATE '2024-06-01'
    QUALIFY row_number() OVER (PARTITION BY src_txn_id ORDER BY report_id DESC) = 1
)
SELECT coalesce(b.posted_on, a.posted_on) AS posting_date, count(b.report_id) AS rows_before,
    count(*) FILTER (b.report_id IS NULL) AS rows_added,
    count(*) FILTER (a.report_id IS NULL) AS rows_removed, count(a.report_id) AS rows_after
FROM first_load b FULL JOIN latest_reports a ON a.report_id = b.report_id
GROUP BY 1
