SELECT src_txn_id, debtor_id, acceptance_date_time, count(*) OVER last_day AS window_payments,
    CAST(sum(cents) OVER last_day AS DECIMAL(28, 2)) AS window_amount
FROM valued WHERE debtor_id IS NOT NULL AND accepted_us IS NOT NULL
WINDOW last_day AS (
    PARTITION BY debtor_id ORDER BY accepted_us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
QUALIFY window_amount >= 10000
