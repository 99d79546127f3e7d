WITH loaded AS (
    SELECT
        *,
        strptime(event_date, '%Y%m%d')::DATE AS date,
        list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market,
        list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS number
    FROM (FROM web_events UNION ALL BY NAME FROM late_events)
)
SELECT
    user_pseudo_id,
    min(date) AS first_date,
    max(date) AS last_date,
    any_value(market ORDER BY event_timestamp, market DESC) AS first_market,
    any_value(market ORDER BY event_timestamp DESC, market DESC) AS last_market,
    count(DISTINCT number) AS sessions,
    count(DISTINCT nullif(ecommerce.transaction_id, '(not set)')) FILTER (event_name = 'purchase') AS orders
FROM loaded
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
