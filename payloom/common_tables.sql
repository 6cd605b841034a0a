WITH reports AS (
    SELECT *,
        CASE WHEN transaction_id IS NOT NULL THEN transaction_id
             WHEN cr_dr_ind = 'C' AND instructing_agent_fi <> 'CA000010'
             THEN account_servicer_reference END AS match_key,
        CASE WHEN cr_dr_ind = 'CRDT' AND instructing_agent_fi <> 'CA000010'
             THEN account_servicer_reference ELSE src_txn_id END AS record_id,
        CASE cr_dr_ind WHEN 'CRDT' THEN 'C' WHEN 'DBIT' THEN 'D' END AS direction,
        epoch_us(acceptance_date_time) AS accepted_us,
        CAST(make_timestamp(accepted_us) - INTERVAL 5 HOUR AS DATE) AS posted_on,
        CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_on,
        TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2)) AS cents,
        regexp_full_match(debtor_account, '[0-9]+-[0-9]+-[0-9]*[1-9][0-9]*') AS proper_debtor,
        regexp_full_match(creditor_account, '[0-9]+-[0-9]+-[0-9]*[1-9][0-9]*') AS proper_creditor
    FROM payment_reports
),
single_reports AS (
    SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1
),
latest_reports AS (
    SELECT * FROM reports WHERE src_txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY src_txn_id ORDER BY report_id DESC) = 1
),
valued AS (
    SELECT * FROM latest_reports WHERE cents > 0
),
ledger_numbers AS (
    SELECT written,
        TRY_CAST(replace(trim(written, ' '), ',', '') AS DECIMAL(18, 2)) AS as_money,
        TRY_CAST(replace(trim(written, ' '), ',', '') AS DECIMAL(18, 6)) AS as_rate
    FROM (
        SELECT DISTINCT
            unnest([acct_curr_amount, orig_curr_amount, cad_equivalent_amt, txn_to_cad_rate])
                AS written
        FROM ledger_txns
    )
    WHERE regexp_full_match(written, ' *-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)? *')
),
codes AS (
    SELECT *, source_json.fl_num AS fl_num, target_json.full_name AS full_name,
        typ = 'financial_institution_number' AND source_id = 'CERTAPAY' AS is_bank,
        typ = 'source_system' AND source_id = 'RDM_DFLT' AND source_cd = 'CERTAPAY' AS is_system,
        CASE WHEN regexp_full_match(effective_from, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
             THEN TRY_CAST(effective_from AS DATE) END AS valid_from,
        CASE WHEN regexp_full_match(effective_to, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
             THEN TRY_CAST(effective_to AS DATE) END AS valid_to,
        coalesce(DATE '2024-07-01' BETWEEN valid_from AND valid_to, false) AS in_force
    FROM ref_codes
),
coded_reports AS (
    SELECT r.*, c.fl_num, c.typ, coalesce(c.full_name, 'UNKN') AS bank_name,
        CASE WHEN c.is_system AND c.in_force THEN c.target_cd ELSE 'UNKN' END AS system_code
    FROM reports r
    LEFT JOIN codes c ON c.fl_num = r.instructed_agent_fi
        OR (c.is_bank AND c.in_force AND c.fl_num = r.instructing_agent_fi)
)
