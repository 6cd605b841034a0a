SELECT report_id, fl_num, typ, bank_name AS cust1_bank_name, bank_name AS cust2_bank_name,
    bank_name AS instrg_agent_clearing_system, system_code AS source_system_cd
FROM coded_reports
