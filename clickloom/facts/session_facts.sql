SELECT
    user_pseudo_id,
    ga_session_id,
    min(date) AS first_date,
    count(DISTINCT date) AS dates,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp,
    max(market_id) AS market_id,
    count(DISTINCT event_timestamp) FILTER (is_view) AS page_views,
    bool_or(event_name = 'add_to_cart') AS has_add_to_cart,
    bool_or(event_name = 'view_cart') AS has_view_cart,
    bool_or(event_name = 'begin_checkout') AS has_begin_checkout,
    bool_or(event_name = 'add_payment_info') AS has_add_payment_info,
    bool_or(event_name = 'purchase') AS has_purchase,
    bool_or(is_checkout_error) AS has_checkout_error,
    count(DISTINCT order_id) AS transactions
FROM hits
WHERE session_pair IS NOT NULL
GROUP BY ALL
