SELECT field, count(*) AS records,
    count(*) FILTER (trim(cell, ' ') <> '' AND cell <> 'UNKN') AS filled,
    count(*) FILTER (cell IS NULL) AS missing, count(*) FILTER (trim(cell, ' ') = '') AS blank,
    count(*) FILTER (cell = 'UNKN') AS unknown
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM enriched_transactions)
UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
GROUP BY field
