SELECT * FROM ledger_txns
