WITH uses AS (
    SELECT 'instructing' AS role, instructing_agent_fi AS agent, received_at FROM single_reports
    UNION ALL
    SELECT 'instructed', instructed_agent_fi, received_at FROM single_reports
)
SELECT role, agent,
    CASE WHEN agent IS NULL THEN 'no_code'
         WHEN agent IN (SELECT fl_num FROM codes WHERE is_bank AND in_force) THEN 'no_name'
         WHEN agent IN (SELECT fl_num FROM codes WHERE is_bank) THEN 'not_in_force'
         ELSE 'unlisted' END AS reason,
    count(*) AS reports, min(received_at) AS first_received, max(received_at) AS last_received
FROM uses
WHERE NOT EXISTS (
    SELECT 1 FROM codes WHERE fl_num = agent AND is_bank AND in_force AND full_name IS NOT NULL)
GROUP BY role, agent
