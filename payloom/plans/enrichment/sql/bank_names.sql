SELECT report_id, bank_name AS cust1_bank_name, bank_name AS cust2_bank_name,
    bank_name AS instrg_agent_clearing_system
FROM coded_reports
