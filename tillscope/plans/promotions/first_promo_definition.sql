SELECT event_name, start_date, end_date, (end_date - start_date + 1)::INT AS event_length, numaudience,
    regexp_replace(coalesce(content, 'UNKNOWN'), '[''\[\]]', '', 'g') AS content,
    regexp_replace(coalesce(code, 'UNKNOWN'), '[''\[\]]', '', 'g') AS code
FROM offer_days
QUALIFY row_number() OVER (PARTITION BY event_name ORDER BY row_seq) = 1
