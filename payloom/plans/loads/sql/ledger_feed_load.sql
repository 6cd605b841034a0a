WITH timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(orig_process_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
             THEN TRY_CAST(orig_process_date AS DATE) END AS process_day,
        CASE WHEN regexp_full_match(user_session_date_time,
                 ' *[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] *')
             THEN TRY_CAST(trim(user_session_date_time) || '+00' AS TIMESTAMPTZ) END AS session_time
    FROM ledger_txns
)
SELECT l.txn_id, l.source_transaction_id, a.as_money AS acct_curr_amount,
    o.as_money AS orig_curr_amount, c.as_money AS cad_equivalent_amt, r.as_rate AS txn_to_cad_rate,
    l.process_day AS orig_process_date, l.session_time AS user_session_date_time,
    CAST(l.acct_curr_amount IS NOT NULL AND a.as_money IS NULL AS INTEGER)
        + CAST(l.orig_curr_amount IS NOT NULL AND o.as_money IS NULL AS INTEGER)
        + CAST(l.cad_equivalent_amt IS NOT NULL AND c.as_money IS NULL AS INTEGER)
        + CAST(l.txn_to_cad_rate IS NOT NULL AND r.as_rate IS NULL AS INTEGER)
        + CAST(l.orig_process_date IS NOT NULL AND l.process_day IS NULL AS INTEGER)
        + CAST(l.user_session_date_time IS NOT NULL AND l.session_time IS NULL AS INTEGER)
        AS unreadable
FROM timed l
LEFT JOIN ledger_numbers a ON a.written = l.acct_curr_amount
LEFT JOIN ledger_numbers o ON o.written = l.orig_curr_amount
LEFT JOIN ledger_numbers c ON c.written = l.cad_equivalent_amt
LEFT JOIN ledger_numbers r ON r.written = l.txn_to_cad_rate
