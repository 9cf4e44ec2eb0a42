WITH RECURSIVE cleaned AS (
    SELECT trim(lower(email), ' ' || chr(9)) AS address, trim(lower(billing_name), ' ' || chr(9)) AS name,
        trim(lower(billing_street), ' ' || chr(9)) AS street, regexp_replace(billing_phone, '[^0-9]', '', 'g') AS phone
    FROM order_export
    WHERE address NOT IN ('', 'notrecorded')
), contacts AS (
    SELECT address, [phone] AS contact FROM cleaned WHERE len(phone) >= 7 AND trim(phone, '0') <> ''
    UNION
    SELECT address, [name, street] FROM cleaned WHERE name <> '' AND street <> ''
), personal AS (
    SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY address) <= 20
), links AS (
    SELECT DISTINCT a.address AS here, b.address AS there FROM personal a JOIN personal b USING (contact)
), reached(email, other) AS (
    SELECT DISTINCT address, address FROM cleaned
    UNION
    SELECT email, there FROM reached JOIN links ON here = other
)
SELECT email, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY email
