WITH RECURSIVE ties AS (
    SELECT ecif_composite_key AS who, ltrim(holding_branch_key, '0') AS branch,
        ltrim(account_number, '0') AS account FROM party_products
    UNION
    SELECT ecif_composite_key, ltrim(holding_branch_key_source, '0'), ltrim(curr_plc_acc_num, '0')
    FROM opened_accounts
),
reach(who, other) AS (
    SELECT who, who FROM ties WHERE who IS NOT NULL
    UNION
    SELECT r.who, b.who
    FROM reach r JOIN ties a ON a.who = r.other
    JOIN ties b ON b.branch = a.branch AND b.account = a.account
)
SELECT r.who AS ecif_composite_key, min(r.other) AS household_id,
    count(DISTINCT r.other) AS customers,
    count(DISTINCT (branch, account)) FILTER (branch IS NOT NULL AND account IS NOT NULL)
        AS accounts
FROM reach r JOIN ties t ON t.who = r.other GROUP BY r.who
