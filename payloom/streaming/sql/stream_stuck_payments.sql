SELECT src_txn_id, min(received_at) FILTER (payment_status IN ('PENDING', 'ACCEPTED')) AS opened_at,
    min(received_at) FILTER (payment_status NOT IN ('PENDING', 'ACCEPTED')) AS resolved_at
FROM reports WHERE src_txn_id IS NOT NULL GROUP BY src_txn_id
HAVING epoch_us(coalesce(resolved_at, (SELECT max(received_at) FROM reports)))
    > epoch_us(opened_at) + 3600000000
