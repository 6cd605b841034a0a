SELECT p.src_txn_id, p.report_id,
    (SELECT min(l.execution_local_date_time) FROM ledger_txns l
     WHERE l.source_transaction_id = p.match_key) AS execution_local_date_time,
    p.posted_on AS posting_date,
    coalesce((SELECT first(full_name ORDER BY valid_from DESC, full_name) FROM codes
              WHERE is_bank AND full_name IS NOT NULL AND fl_num = p.instructing_agent_fi
                  AND p.posted_on BETWEEN valid_from AND valid_to), 'UNKN') AS cust1_bank_name,
    coalesce((SELECT first(full_name ORDER BY valid_from DESC, full_name) FROM codes
              WHERE is_bank AND full_name IS NOT NULL AND fl_num = p.instructed_agent_fi
                  AND p.posted_on BETWEEN valid_from AND valid_to), 'UNKN') AS cust2_bank_name
FROM latest_reports p
