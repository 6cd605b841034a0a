SELECT l.* FROM reports r LEFT JOIN ledger_txns l ON l.source_transaction_id = r.match_key
