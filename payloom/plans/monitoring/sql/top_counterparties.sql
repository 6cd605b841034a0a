SELECT debtor_id,
    CAST(row_number() OVER (PARTITION BY debtor_id ORDER BY sum(cents) DESC, creditor_id)
        AS INTEGER) AS place,
    creditor_id, count(*) AS payments, CAST(sum(cents) AS DECIMAL(28, 2)) AS total_amount,
    CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER (PARTITION BY debtor_id) AS DOUBLE)
        AS share
FROM valued WHERE debtor_id IS NOT NULL AND creditor_id IS NOT NULL
GROUP BY debtor_id, creditor_id
QUALIFY place <= 3
