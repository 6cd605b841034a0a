WITH counted AS (
    SELECT (SELECT count(*) FROM reports x WHERE x.report_id = r.report_id) AS copies,
        (SELECT count(*) FROM ledger_txns WHERE source_transaction_id = r.match_key) AS ledger_rows,
        (SELECT count(*) FROM codes WHERE fl_num = r.instructed_agent_fi
            OR (is_bank AND in_force AND fl_num = r.instructing_agent_fi)) AS code_rows
    FROM single_reports r
)
SELECT copies, ledger_rows, code_rows, count(*) AS reports,
    count(*) * copies * greatest(1, ledger_rows) * greatest(1, code_rows) AS records
FROM counted GROUP BY copies, ledger_rows, code_rows
