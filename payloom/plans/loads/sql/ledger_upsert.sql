SELECT record_id AS txn_id,
    CASE WHEN record_id IN (SELECT txn_id FROM ledger_txns) THEN 'updated' ELSE 'inserted' END
        AS action,
    payment_status AS txn_status_code, currency AS orig_curr_cd, direction AS cr_dr_code,
    DATE '2024-07-01' AS processing_date
FROM reports WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY report_id DESC) = 1
UNION ALL
SELECT txn_id, 'kept', txn_status_code, orig_curr_cd, cr_dr_code, processing_date
FROM ledger_txns l WHERE NOT EXISTS (SELECT 1 FROM reports r WHERE r.record_id = l.txn_id)
