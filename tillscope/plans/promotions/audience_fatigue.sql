WITH exposure AS (
    SELECT * FROM audience_unpivot JOIN (SELECT DISTINCT event_name, event_date FROM promo_cells) USING (event_name)
), days AS (
    SELECT email, count(*) AS running,
        event_date - (row_number() OVER (PARTITION BY email ORDER BY event_date))::INT AS streak
    FROM exposure GROUP BY email, event_date
), streaks AS (
    SELECT email, count(*) AS length, max(running) AS running FROM days GROUP BY email, streak
), promos AS (
    SELECT email, count(DISTINCT event_name) AS promo_count FROM exposure GROUP BY email
)
SELECT email, promo_count, sum(length)::BIGINT AS covered_days, max(running) AS max_concurrent,
    max(length) AS longest_streak
FROM promos JOIN streaks USING (email)
GROUP BY ALL
