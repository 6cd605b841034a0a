SELECT report_id, system_code AS source_system_cd FROM coded_reports
