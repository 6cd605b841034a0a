WITH folded AS (
    SELECT regexp_replace(trim(lower(creditor_name), ' '), ' +', ' ', 'g') AS spelled,
        bool_or(fraud_check_action = 'BLOCK') AS is_listed
    FROM reports GROUP BY 1 HAVING spelled <> ''
),
pairs AS (
    SELECT p.spelled AS payee_name, l.spelled AS listed_name,
        array_to_string(list_distinct(regexp_extract_all(payee_name || listed_name, '(?s).')), '')
            AS letters,
        array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS stand_ins
    FROM folded p JOIN folded l ON l.is_listed AND abs(length(p.spelled) - length(l.spelled)) <= 2
)
-- levenshtein counts bytes, so each character of the pair first gets a one-byte stand-in.
SELECT payee_name, listed_name,
    CAST(levenshtein(translate(payee_name, letters, stand_ins),
                     translate(listed_name, letters, stand_ins)) AS INTEGER) AS distance
FROM pairs WHERE distance <= 2
