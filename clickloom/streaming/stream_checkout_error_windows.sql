SELECT
    time_bucket(INTERVAL 15 MINUTE, make_timestamp(event_timestamp)) - to_minutes(back) AS window_start,
    market_id,
    count(*) FILTER (event_name = 'begin_checkout') AS checkout_events,
    count(*) FILTER (is_checkout_error) AS error_events,
    count(*) FILTER (event_name = 'purchase') AS purchase_events,
    error_events / nullif(checkout_events, 0) AS errors_per_checkout
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM hits)
WHERE is_checkout_error OR event_name IN ('begin_checkout', 'purchase')
GROUP BY 1, 2
