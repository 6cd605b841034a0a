SELECT txn_id, source_transaction_id, source_system_cd, execution_local_date_time,
    cad_equivalent_amt,
    CASE WHEN source_transaction_id IS NULL THEN 'no_key'
         WHEN source_transaction_id IN (SELECT account_servicer_reference FROM reports)
         THEN 'rule_excluded' ELSE 'no_report' END AS reason
FROM ledger_txns l
WHERE NOT EXISTS (SELECT 1 FROM reports r WHERE r.match_key = l.source_transaction_id)
