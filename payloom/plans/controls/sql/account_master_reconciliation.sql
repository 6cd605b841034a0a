WITH mentions AS (
    SELECT 'party' AS feed, holding_branch_key AS b, account_number AS a, ecif_composite_key AS who
    FROM party_products
    UNION ALL
    SELECT 'opening', holding_branch_key_source, curr_plc_acc_num, ecif_composite_key
    FROM opened_accounts
    UNION ALL
    SELECT 'report', holding_branch_key, account_number, CAST(report_id AS VARCHAR) FROM reports
)
SELECT ltrim(b, '0') AS branch, ltrim(a, '0') AS account,
    count(DISTINCT who) FILTER (feed = 'party') AS holders,
    count(DISTINCT who) FILTER (feed = 'report') AS reports,
    CASE WHEN bool_and(feed = 'report') THEN 'unknown'
         WHEN bool_and(feed <> 'opening') THEN 'party_only'
         WHEN bool_and(feed <> 'party') THEN 'opening_only'
         WHEN list_has_any(list(who) FILTER (feed = 'party' AND who IS NOT NULL),
                           list(who) FILTER (feed = 'opening' AND who IS NOT NULL)) THEN 'agreed'
         ELSE 'customer_differs' END AS status
FROM mentions WHERE b IS NOT NULL AND a IS NOT NULL GROUP BY 1, 2
