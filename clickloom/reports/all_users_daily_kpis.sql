SELECT
    date AS event_date,
    count(DISTINCT user_pseudo_id) AS total_users,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'add_to_cart') AS users_with_add_to_cart,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'view_cart') AS users_with_view_cart,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'begin_checkout') AS users_with_begin_checkout,
    count(DISTINCT user_pseudo_id) FILTER (order_id IS NOT NULL) AS users_with_transaction
FROM hits
WHERE table_suffix BETWEEN '20250101' AND '20260131' AND hostname = 'www.shop.example.com'
GROUP BY date
