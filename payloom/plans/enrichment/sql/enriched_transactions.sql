SELECT r.record_id AS txn_id, l.card_number,
    ltrim(string_split(r.debtor_account, '-')[3], '0') AS account_number,
    ltrim(string_split(r.debtor_account, '-')[2], '0') AS holding_branch_key,
    r.account_key, r.system_code AS source_system_cd, '04' AS channel_cd,
    r.record_id AS source_transaction_id, l.execution_local_date_time, r.posted_on AS posting_date,
    r.direction AS cr_dr_code, 'N' AS cash_code, r.msg_type_code, r.currency AS acct_curr_cd,
    l.acct_curr_amount, r.currency AS orig_curr_cd, CAST(r.cents AS VARCHAR) AS orig_curr_amount,
    CAST(r.cents AS VARCHAR) AS cad_equivalent_amt, '0.00' AS orig_curr_cash_amount,
    '0.00' AS case_cad_equivalent_amt, '1' AS acct_to_cad_rate, '1' AS txn_to_acct_rate,
    '1' AS txn_to_cad_rate, 'TXN' AS txn_curr_rate_ind, l.ecif_compisite_key, l.ip_address,
    l.orph_ind, 'YYYY-MM-DD' AS orig_process_date, 'N' AS loaded_to_cerebro, 'Y'
        AS loaded_to_hunter,
    ltrim(string_split(r.creditor_account, '-')[3], '0') AS opp_account_number,
    ltrim(string_split(r.creditor_account, '-')[2], '0') AS opp_branch_key,
    '0.00' AS rules_cash_cad_equivalent_amt, l.operation_type, r.payment_status AS txn_status_code,
    l.txn_response_cd, l.cad_equivalent_amt AS rules_cad_equivalent_amt,
    r.interac_ref_num AS emit_transfer_cd, r.creditor_name AS emit_recipient_name,
    r.creditor_mobile_no AS recipient_sms, r.debtor_email AS sender_email,
    DATE '2024-07-01' AS processing_date, r.creditor_email_phone AS recipient_email,
    r.instructed_agent_fi AS instr_agent_id, r.bank_name AS instrg_agent_clearing_system,
    r.transaction_type AS txn_status, r.transaction_type_desc AS txn_type,
    r.debtor_name AS sndr_agt_name, r.debtor_legal_name AS cust1_org_legal_name,
    r.creditor_legal_name AS cust2_org_legal_name, r.bank_name AS cust1_bank_name,
    r.bank_name AS cust2_bank_name, l.currency_conversion_rate, l.user_id, l.user_device_type,
    l.user_session_date_time, r.creditor_memo AS transaction_memo_line_1,
    r.creditor_ip_address AS client_ip_addr, r.debtor_id, r.creditor_id AS addl_field_10,
    CAST(NULL AS VARCHAR) AS fx_rate_exchange_rate, r.debtor_account AS addl_field_7,
    r.creditor_account AS addl_field_8, r.fraud_check_action AS addl_field_9
FROM coded_reports r LEFT JOIN ledger_txns l ON l.source_transaction_id = r.match_key
