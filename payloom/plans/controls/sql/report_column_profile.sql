WITH counted AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT * EXCLUDE (report_id, received_at, acceptance_date_time, amount)
        FROM payment_reports)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, CAST(coalesce(sum(n) FILTER (cell IS NULL), 0) AS BIGINT) AS null_rows,
    CAST(coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0) AS BIGINT) AS blank_rows,
    count(cell) AS distinct_values, CAST(max(length(cell)) AS INTEGER) AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_rows
FROM counted GROUP BY column_name
