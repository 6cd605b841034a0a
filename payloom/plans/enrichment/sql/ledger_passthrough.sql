SELECT r.report_id, l.card_number, l.execution_local_date_time, l.acct_curr_amount,
    l.ecif_compisite_key, l.ip_address, l.orph_ind, l.operation_type, l.txn_response_cd,
    l.currency_conversion_rate, l.user_id, l.user_device_type, l.user_session_date_time
FROM reports r LEFT JOIN ledger_txns l ON l.source_transaction_id = r.match_key
