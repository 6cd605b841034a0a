SELECT typ, source_id, source_cd, target_cd, effective_from, effectibve_to, effective_to, fl_num,
    full_name
FROM codes
