WITH compared AS (
    SELECT l.source_system_cd,
        unnest(['account_number', 'holding_branch_key', 'account_key', 'msg_type_code',
            'debtor_id']) AS field,
        unnest([r.account_number, r.holding_branch_key, r.account_key, r.msg_type_code,
            r.debtor_id]) AS a,
        unnest([l.account_number, l.holding_branch_key, l.account_key, l.msg_type_code,
            l.debtor_id]) AS b
    FROM single_reports r JOIN ledger_txns l ON l.source_transaction_id = r.match_key
)
SELECT source_system_cd, field, count(*) AS pairs,
    count(*) FILTER (a IS NULL OR b IS NULL) AS missing, count(*) FILTER (a = b) AS same,
    count(*) FILTER (a <> b AND ltrim(a, '0') = ltrim(b, '0')) AS zeros_only,
    count(*) FILTER (ltrim(a, '0') <> ltrim(b, '0')) AS conflicting
FROM compared GROUP BY source_system_cd, field
