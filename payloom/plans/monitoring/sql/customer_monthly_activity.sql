SELECT ecif_composite_key, CAST(date_trunc('month', posted_on) AS DATE) AS month_start,
    count(*) AS payments, count(DISTINCT account_key) AS accounts,
    CAST(coalesce(sum(cents) FILTER (cr_dr_ind IN ('CRDT', 'C')), 0) AS DECIMAL(28, 2))
        AS credit_amount,
    CAST(coalesce(sum(cents) FILTER (cr_dr_ind IN ('DBIT', 'D')), 0) AS DECIMAL(28, 2))
        AS debit_amount,
    max(cents) AS largest_amount
FROM valued
JOIN (SELECT DISTINCT amount_key, ecif_composite_key FROM party_products)
    ON amount_key = account_key
WHERE ecif_composite_key IS NOT NULL AND posted_on IS NOT NULL
GROUP BY 1, 2
