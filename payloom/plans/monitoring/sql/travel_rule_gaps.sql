WITH judged AS (
    SELECT *, coalesce(trim(debtor_name, ' ') = '', true) AS payer_unnamed,
        coalesce(trim(creditor_name, ' ') = '', true) AS payee_unnamed,
        proper_debtor IS NOT TRUE AS payer_unplaced, proper_creditor IS NOT TRUE AS payee_unplaced
    FROM valued WHERE cents >= 1000
)
SELECT instructing_agent_fi, CAST(date_trunc('month', posted_on) AS DATE) AS month_start,
    count(*) AS payments,
    count(*) FILTER (payer_unnamed OR payer_unplaced OR payee_unnamed OR payee_unplaced)
        AS incomplete,
    count(*) FILTER (payer_unnamed) AS no_payer_name,
    count(*) FILTER (payer_unplaced) AS no_payer_account,
    count(*) FILTER (payee_unnamed) AS no_payee_name,
    count(*) FILTER (payee_unplaced) AS no_payee_account
FROM judged GROUP BY 1, 2
