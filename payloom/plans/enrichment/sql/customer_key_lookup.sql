WITH offers AS (
    SELECT 1 AS step, 'party' AS found_in, holding_branch_key AS branch, account_number AS account,
        party_key, ecif_composite_key FROM party_products
    UNION ALL
    SELECT 2, 'account', holding_branch_key, account_number, NULL, ecif_composite_key
    FROM party_products
    UNION ALL
    SELECT 3, 'opening', holding_branch_key_source, curr_plc_acc_num, NULL, ecif_composite_key
    FROM opened_accounts
),
best AS (
    SELECT r.report_id, o.found_in, min(o.ecif_composite_key) AS customer,
        count(DISTINCT o.ecif_composite_key) AS candidates
    FROM reports r
    JOIN offers o ON ltrim(o.branch, '0') = ltrim(r.holding_branch_key, '0')
        AND ltrim(o.account, '0') = ltrim(r.account_number, '0')
    WHERE o.ecif_composite_key IS NOT NULL AND (o.step > 1 OR o.party_key = r.party_key)
    GROUP BY r.report_id, o.step, o.found_in
    QUALIFY row_number() OVER (PARTITION BY r.report_id ORDER BY o.step) = 1
)
SELECT report_id, customer AS ecif_composite_key, found_in, coalesce(candidates, 0) AS candidates,
    CASE WHEN found_in IS NULL THEN 'Y' ELSE 'N' END AS orph_ind
FROM single_reports LEFT JOIN best USING (report_id)
