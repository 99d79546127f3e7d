WITH merged AS (
    FROM (FROM web_events WHERE table_suffix = event_date UNION ALL BY NAME FROM late_events)
    QUALIFY rank() OVER (
        PARTITION BY event_date, event_timestamp, event_name, user_pseudo_id
        ORDER BY delivered_at DESC NULLS LAST, delivery_id DESC
    ) = 1
)
SELECT
    strptime(merged.event_date, '%Y%m%d')::DATE AS event_date,
    count(DISTINCT user_pseudo_id) AS total_users,
    count(DISTINCT
        user_pseudo_id || list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value
    ) AS sessions,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'add_to_cart') AS users_with_add_to_cart,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'view_cart') AS users_with_view_cart,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'begin_checkout') AS users_with_begin_checkout,
    count(DISTINCT user_pseudo_id) FILTER (ecommerce.transaction_id <> '(not set)') AS users_with_transaction,
    merged.event_date IN (SELECT late_events.event_date FROM late_events) AS restated
FROM merged
WHERE device.web_info.hostname = 'www.shop.example.com'
GROUP BY merged.event_date
