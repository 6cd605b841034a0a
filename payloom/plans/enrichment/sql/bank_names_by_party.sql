WITH banks AS (
    SELECT fl_num, first(full_name ORDER BY valid_from DESC, full_name) AS bank
    FROM codes WHERE is_bank AND in_force AND full_name IS NOT NULL GROUP BY fl_num
)
SELECT r.report_id, coalesce(payer.bank, 'UNKN') AS cust1_bank_name,
    coalesce(payee.bank, 'UNKN') AS cust2_bank_name
FROM reports r
LEFT JOIN banks payer ON payer.fl_num = r.instructing_agent_fi
LEFT JOIN banks payee ON payee.fl_num = r.instructed_agent_fi
