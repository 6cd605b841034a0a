SELECT r.report_id, r.match_key, r.received_on AS opened_on, min(l.processing_date) AS cleared_on,
    CAST(coalesce(cleared_on, DATE '2024-07-01') - opened_on AS INTEGER) AS days_open
FROM single_reports r
LEFT JOIN ledger_txns l
    ON l.source_transaction_id = r.match_key AND l.processing_date <= DATE '2024-07-01'
WHERE r.match_key IS NOT NULL AND r.received_on <= DATE '2024-07-01'
GROUP BY r.report_id, r.match_key, r.received_on
HAVING cleared_on IS NULL OR cleared_on > opened_on
