WITH marked AS (
    SELECT *, billing_street IS DISTINCT FROM lag(billing_street) OVER in_time AS moved,
        row_number() OVER in_time AS place
    FROM order_export
    WHERE email IS NOT NULL AND created_timestamp IS NOT NULL AND billing_street IS NOT NULL
    WINDOW in_time AS (PARTITION BY email ORDER BY created_timestamp, row_seq)
), numbered AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY email ORDER BY place))::BIGINT AS version_no FROM marked
)
SELECT email, version_no, billing_street, arg_min(billing_city, place) AS billing_city,
    arg_min(billing_province, place) AS billing_province, min(created_timestamp) AS valid_from,
    lead(min(created_timestamp)) OVER (PARTITION BY email ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY email, version_no, billing_street
