SELECT src_txn_id, debtor_id, posted_on AS posting_date, cents AS amount,
    count(*) OVER history AS history_payments,
    CAST(sum(cents) OVER history AS DECIMAL(28, 2)) AS history_amount
FROM valued WHERE debtor_id IS NOT NULL AND posted_on IS NOT NULL
WINDOW history AS (PARTITION BY debtor_id ORDER BY posted_on - DATE '1970-01-01'
                   RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING)
QUALIFY history_payments >= 5
    AND CAST(cents AS DECIMAL(28, 2)) * history_payments >= 5 * history_amount
