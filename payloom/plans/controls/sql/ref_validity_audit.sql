WITH keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY typ, source_id, source_cd, fl_num) AS grp FROM codes
),
cuts AS (
    SELECT DISTINCT grp, unnest([valid_from, valid_to + 1]) AS cut
    FROM keyed WHERE valid_from <= valid_to
),
spans AS (
    SELECT grp, lead(cut) OVER (PARTITION BY grp ORDER BY cut) - cut AS span_days,
        (SELECT count(*) FROM keyed k
         WHERE k.grp = cuts.grp AND cut BETWEEN valid_from AND valid_to) AS covers
    FROM cuts
)
SELECT typ, source_id, source_cd, fl_num, count(*) AS code_rows,
    count(*) FILTER (valid_from IS NULL OR valid_to IS NULL) AS unreadable,
    count(*) FILTER (valid_from > valid_to) AS reversed,
    (SELECT CAST(coalesce(sum(span_days), 0) AS BIGINT) FROM spans s
     WHERE s.grp = keyed.grp AND covers > 1) AS overlap_days,
    (SELECT CAST(coalesce(sum(span_days), 0) AS BIGINT) FROM spans s
     WHERE s.grp = keyed.grp AND covers = 0) AS gap_days,
    count(*) FILTER (effectibve_to IS DISTINCT FROM effective_to) AS twin_differs
FROM keyed GROUP BY grp, typ, source_id, source_cd, fl_num
