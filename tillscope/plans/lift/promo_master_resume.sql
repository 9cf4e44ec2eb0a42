SELECT event_name, sku, start_date, end_date,
    preperiod_daily_qty, during_daily_qty, postperiod_daily_qty, qty_naive_lift_perc,
    preperiod_daily_rev, during_daily_rev, postperiod_daily_rev, rev_naive_lift_perc,
    pre_events, during_events, post_events
FROM promo_master
