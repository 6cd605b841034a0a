SELECT src_txn_id, report_id, payment_status, creditor_account, amount,
    min(received_at) OVER payment AS first_received, count(*) OVER payment AS reports
FROM single_reports WHERE src_txn_id IS NOT NULL
WINDOW payment AS (PARTITION BY src_txn_id)
QUALIFY report_id = max(report_id) OVER payment
