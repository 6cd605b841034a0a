SELECT r.report_id, r.posted_on AS posting_date, l.card_number, r.bank_name AS cust1_bank_name
FROM coded_reports r LEFT JOIN ledger_txns l ON l.source_transaction_id = r.match_key
