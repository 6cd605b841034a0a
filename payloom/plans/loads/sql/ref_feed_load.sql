SELECT typ, source_id, source_cd, target_cd, fl_num, full_name, valid_from, valid_to, in_force
FROM codes
