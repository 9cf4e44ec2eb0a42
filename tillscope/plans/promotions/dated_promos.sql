-- The promotion sheet with real dates and the stated audience as a number.
WITH cells AS (
    SELECT row_seq, 'start' AS side, trim(start_date, ' ') AS cell FROM promo_sheet
    UNION ALL
    SELECT row_seq, 'end', trim(end_date, ' ') FROM promo_sheet
), days AS (
    SELECT row_seq, side,
        CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}( \d\d?:\d\d)?')
            THEN try_strptime(cell, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M'])::DATE
        END AS day
    FROM cells
)
SELECT p.* REPLACE (s.day AS start_date, coalesce(e.day, s.day + 7) AS end_date),
    CASE WHEN regexp_full_match(trim(stated_audience, ' '), '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(stated_audience AS DOUBLE) ELSE -1 END AS numaudience
FROM promo_sheet p
JOIN days s ON s.row_seq = p.row_seq AND s.side = 'start'
JOIN days e ON e.row_seq = p.row_seq AND e.side = 'end'
