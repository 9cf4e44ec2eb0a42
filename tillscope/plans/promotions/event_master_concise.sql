SELECT d.row_seq, d.event_name, d.start_date, d.end_date,
    coalesce(code, 'UNKNOWN') AS code, coalesce(content, 'UNKNOWN') AS content,
    coalesce(stated_audience, 'UNKNOWN') AS stated_audience, coalesce(channel, 'UNKNOWN') AS channel,
    day_index, event_date, sku, recipient_count, (d.end_date - d.start_date)::INT AS event_length
FROM offer_days d JOIN promo_plan_load USING (row_seq)
WHERE status = 'ok'
