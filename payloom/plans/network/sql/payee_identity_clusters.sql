WITH RECURSIVE given AS (
    SELECT DISTINCT creditor_account AS account,
        unnest([creditor_email_phone, creditor_mobile_no]) AS raw
    FROM reports WHERE proper_creditor
),
contacts AS (
    SELECT DISTINCT account,
        CASE WHEN contains(raw, '@') THEN lower(trim(raw, ' '))
             WHEN length(digits) >= 10 THEN nullif(right(digits, 10), '0000000000') END AS contact
    FROM (SELECT *, regexp_replace(raw, '[^0-9]', '', 'g') AS digits FROM given)
),
reach(account, other) AS (
    SELECT account, account FROM contacts
    UNION
    SELECT r.account, b.account
    FROM reach r JOIN contacts a ON a.account = r.other JOIN contacts b ON b.contact = a.contact
)
SELECT account AS creditor_account, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach GROUP BY account
