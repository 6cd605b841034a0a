SELECT r.report_id, r.match_key, r.account_number, r.holding_branch_key, r.account_key,
    r.msg_type_code, r.debtor_id, l.txn_id AS l_txn_id,
    l.source_transaction_id AS l_source_transaction_id, l.account_number AS l_account_number,
    l.holding_branch_key AS l_holding_branch_key, l.account_key AS l_account_key,
    l.msg_type_code AS l_msg_type_code, l.debtor_id AS l_debtor_id
FROM reports r LEFT JOIN ledger_txns l ON l.source_transaction_id = r.match_key
