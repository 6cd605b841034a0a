SELECT report_id, payment_status AS txn_status_code, interac_ref_num AS emit_transfer_cd,
    creditor_name AS emit_recipient_name, creditor_mobile_no AS recipient_sms,
    debtor_email AS sender_email, creditor_email_phone AS recipient_email,
    instructed_agent_fi AS instr_agent_id, transaction_type AS txn_status,
    transaction_type_desc AS txn_type, debtor_name AS sndr_agt_name,
    debtor_legal_name AS cust1_org_legal_name, creditor_legal_name AS cust2_org_legal_name,
    creditor_memo AS transaction_memo_line_1, creditor_ip_address AS client_ip_addr,
    debtor_account AS addl_field_7, creditor_account AS addl_field_8,
    fraud_check_action AS addl_field_9, creditor_id AS addl_field_10, currency AS acct_curr_cd,
    currency AS orig_curr_cd, account_key, msg_type_code, debtor_id, '04' AS channel_cd,
    'N' AS cash_code, 'N' AS loaded_to_cerebro, 'Y' AS loaded_to_hunter,
    CAST(NULL AS VARCHAR) AS fx_rate_exchange_rate, 'YYYY-MM-DD' AS orig_process_date
FROM reports
