SELECT r.report_id, coalesce(c.full_name, 'UNKN') AS bank_name,
    count(*) FILTER (r.run_on = DATE '2024-04-01') AS records_before,
    count(*) FILTER (r.run_on = DATE '2024-07-01') AS records_after
FROM (SELECT *, unnest([DATE '2024-04-01', DATE '2024-07-01']) AS run_on FROM single_reports) r
LEFT JOIN codes c ON c.fl_num = r.instructed_agent_fi OR (c.fl_num = r.instructing_agent_fi
    AND c.is_bank AND r.run_on BETWEEN c.valid_from AND c.valid_to)
GROUP BY 1, 2 HAVING records_before <> records_after
