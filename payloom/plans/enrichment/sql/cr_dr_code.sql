SELECT report_id, direction AS cr_dr_code FROM reports
