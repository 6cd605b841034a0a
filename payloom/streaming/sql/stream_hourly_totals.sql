SELECT to_timestamp(epoch(date_trunc('hour', make_timestamp(accepted_us)))) AS hour_start,
    instructing_agent_fi, currency, count(*) AS reports,
    count(*) FILTER (fraud_check_action IN ('HOLD', 'BLOCK')) AS flagged,
    CAST(coalesce(sum(cents), 0) AS DECIMAL(28, 2)) AS total_amount
FROM single_reports WHERE accepted_us IS NOT NULL GROUP BY 1, 2, 3
