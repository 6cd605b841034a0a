WITH booked AS (
    SELECT row_number() OVER () AS nth, txn_id, source_transaction_id, execution_local_date_time,
        as_money, operation_type IS NOT DISTINCT FROM 'REVERSAL' AS is_reversal
    FROM ledger_txns LEFT JOIN ledger_numbers ON written = orig_curr_amount
)
SELECT r.txn_id, r.source_transaction_id, r.execution_local_date_time, -r.as_money AS undone_amount,
    b.txn_id AS original_txn_id, b.execution_local_date_time AS original_booked_at
FROM booked r
LEFT JOIN booked b ON NOT b.is_reversal AND b.source_transaction_id = r.source_transaction_id
    AND b.as_money = -r.as_money AND b.execution_local_date_time <= r.execution_local_date_time
WHERE r.is_reversal
QUALIFY row_number() OVER (
    PARTITION BY r.nth ORDER BY original_booked_at DESC, original_txn_id DESC NULLS LAST) = 1
