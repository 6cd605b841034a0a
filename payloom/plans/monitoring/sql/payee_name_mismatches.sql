SELECT src_txn_id, typed_name, legal_name,
    -- levenshtein counts bytes, so each character of the pair first gets a one-byte stand-in.
    CAST(levenshtein(translate(typed_name, letters, stand_ins),
                     translate(legal_name, letters, stand_ins)) AS INTEGER) AS distance
FROM (
    SELECT src_txn_id,
        array_to_string(list_sort([
            word FOR word IN regexp_extract_all(lower(creditor_name), '[\pL\pM0-9]+')
            IF word NOT IN ('ltd', 'inc')]), ' ') AS typed_name,
        array_to_string(list_sort([
            word FOR word IN regexp_extract_all(lower(creditor_legal_name), '[\pL\pM0-9]+')
            IF word NOT IN ('ltd', 'inc')]), ' ') AS legal_name,
        array_to_string(list_distinct(regexp_extract_all(typed_name || legal_name, '.')), '')
            AS letters,
        array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS stand_ins
    FROM latest_reports
)
WHERE typed_name <> '' AND legal_name <> ''
    AND 4 * distance > greatest(length(typed_name), length(legal_name))
