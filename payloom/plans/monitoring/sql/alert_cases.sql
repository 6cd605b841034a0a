WITH alerts AS (
    SELECT 'large' AS rule, debtor_id AS member_id,
        make_timestamp(epoch_us(acceptance_date_time)) - INTERVAL 5 HOUR AS local_time
    FROM large_transfers_24h
    UNION ALL
    SELECT 'series', debtor_id, make_timestamp(epoch_us(ended_at)) - INTERVAL 5 HOUR
    FROM structuring_alerts
    UNION ALL
    SELECT 'spike', debtor_id, posting_date FROM amount_spikes
    UNION ALL
    SELECT 'funnel', creditor_id, week_start FROM funnel_payees
)
SELECT member_id, CAST(date_trunc('week', local_time) AS DATE) AS week_start,
    count(*) FILTER (rule = 'large') AS large_transfers,
    count(*) FILTER (rule = 'series') AS structuring,
    count(*) FILTER (rule = 'spike') AS spikes,
    count(*) FILTER (rule = 'funnel') AS funnels,
    CAST(count(DISTINCT rule) AS INTEGER) AS rules
FROM alerts GROUP BY 1, 2
