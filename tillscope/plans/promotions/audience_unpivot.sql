SELECT DISTINCT event_name, email
FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (row_seq))::VARCHAR FROM audience_sheet) ON COLUMNS(*)
    INTO NAME event_name VALUE email)
WHERE trim(email, ' ') <> ''
