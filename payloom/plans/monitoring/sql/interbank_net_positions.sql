WITH settled AS (
    SELECT *, least(instructing_agent_fi, instructed_agent_fi) AS agent_a,
        greatest(instructing_agent_fi, instructed_agent_fi) AS agent_b
    FROM valued
    WHERE payment_status = 'SETTLED' AND currency IS NOT NULL AND posted_on IS NOT NULL
        AND instructing_agent_fi <> instructed_agent_fi
)
SELECT posted_on AS posting_date, currency, agent_a, agent_b, count(*) AS payments,
    CAST(coalesce(sum(cents) FILTER (instructing_agent_fi = agent_a), 0) AS DECIMAL(28, 2))
        AS a_to_b,
    CAST(coalesce(sum(cents) FILTER (instructing_agent_fi = agent_b), 0) AS DECIMAL(28, 2))
        AS b_to_a,
    CAST(a_to_b - b_to_a AS DECIMAL(28, 2)) AS net_a_to_b
FROM settled GROUP BY 1, 2, 3, 4
