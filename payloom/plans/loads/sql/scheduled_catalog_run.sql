WITH verdicts AS (
    SELECT report_id, count(*) AS copies, bool_and(accepted) AS passes
    FROM report_feed_load GROUP BY report_id
),
outcomes AS (
    SELECT report_id, copies, match_key,
        CASE WHEN NOT passes THEN 'quarantined'
             WHEN report_id < max(report_id) OVER (PARTITION BY passes, src_txn_id)
             THEN 'superseded' ELSE 'published' END AS outcome
    FROM verdicts JOIN single_reports USING (report_id)
),
records AS (
    SELECT report_id, DATE '2024-07-01' AS processing_date,
        (SELECT min(execution_local_date_time) FROM ledger_txns
         WHERE source_transaction_id = match_key) AS execution_local_date_time,
        cust1_bank_name, cust2_bank_name, ecif_composite_key AS ecif_compisite_key, orph_ind
    FROM customer_key_lookup
    JOIN (SELECT DISTINCT * FROM bank_names_by_party) USING (report_id)
    JOIN outcomes USING (report_id)
    WHERE outcome = 'published'
)
SELECT report_id, copies, outcome, records.* EXCLUDE (report_id)
FROM outcomes LEFT JOIN records USING (report_id)
