SELECT report_id, posted_on AS posting_date FROM reports
