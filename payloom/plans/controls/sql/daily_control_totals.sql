SELECT CASE WHEN grouping(posted_on) = 1 THEN 'all' WHEN grouping(currency) = 1 THEN 'day'
            ELSE 'detail' END AS level,
    posted_on AS posting_date, currency, direction AS cr_dr_code, count(*) AS report_rows,
    count(DISTINCT report_id) AS reports, count(DISTINCT src_txn_id) AS payments,
    CAST(coalesce(sum(cents), 0) AS DECIMAL(28, 2)) AS total_amount
FROM reports GROUP BY GROUPING SETS ((posted_on, currency, direction), (posted_on), ())
