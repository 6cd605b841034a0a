SELECT r.report_id, r.received_on AS processing_date, l.card_number,
    coalesce(c.full_name, 'UNKN') AS cust1_bank_name
FROM reports r
LEFT JOIN ledger_txns l ON l.source_transaction_id = r.match_key
LEFT JOIN codes c ON c.fl_num = r.instructed_agent_fi OR (c.fl_num = r.instructing_agent_fi
    AND c.is_bank AND r.received_on BETWEEN c.valid_from AND c.valid_to)
