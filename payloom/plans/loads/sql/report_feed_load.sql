SELECT report_id, faults = '' AS accepted, faults
FROM (
    SELECT report_id, concat_ws(',',
        CASE WHEN src_txn_id IS NULL OR src_txn_id = '' THEN 'id' END,
        CASE WHEN cr_dr_ind IS NULL OR cr_dr_ind NOT IN ('C', 'D', 'CRDT', 'DBIT')
             THEN 'indicator' END,
        CASE WHEN acceptance_date_time IS NULL THEN 'time' END,
        CASE WHEN NOT isfinite(amount) OR amount <= 0 THEN 'amount' END,
        CASE WHEN NOT regexp_full_match(debtor_account, '[0-9]+-[0-9]+-[0-9]+')
             THEN 'debtor_account' END,
        CASE WHEN NOT regexp_full_match(creditor_account, '[0-9]+-[0-9]+-[0-9]+')
             THEN 'creditor_account' END,
        CASE WHEN NOT regexp_full_match(instructing_agent_fi, 'CA[0-9]{6}')
                  OR NOT regexp_full_match(instructed_agent_fi, 'CA[0-9]{6}') THEN 'agent' END
    ) AS faults
    FROM payment_reports
)
