SELECT
    date_trunc('week', date)::DATE AS week,
    market_id,
    count(*) AS events,
    count(DISTINCT user_pseudo_id) AS total_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'view_item_list') AS view_item_list_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'view_item') AS view_item_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'add_to_cart') AS add_to_cart_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS purchase_users
FROM hits
GROUP BY ALL
