WITH counted AS (
    SELECT r.*,
        (SELECT count(*) FROM ledger_txns WHERE source_transaction_id = r.match_key) AS by_key,
        (SELECT count(*) FROM ledger_txns
         WHERE source_transaction_id = r.account_servicer_reference) AS by_reference
    FROM single_reports r
)
SELECT posted_on AS posting_date,
    CASE WHEN match_key IS NULL THEN 'none' WHEN transaction_id IS NULL THEN 'reference'
         ELSE 'transaction_id' END AS route,
    count(*) AS reports, count(*) FILTER (by_key = 0) AS unmatched,
    count(*) FILTER (by_key = 1) AS matched_once, count(*) FILTER (by_key > 1) AS matched_many,
    count(*) FILTER (by_key = 0 AND by_reference > 0) AS missed_by_rule,
    count(*) FILTER (by_key > 0) / count(*) AS match_rate
FROM counted GROUP BY 1, 2
