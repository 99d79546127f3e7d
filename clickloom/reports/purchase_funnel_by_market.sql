SELECT
    date,
    market_id,
    count(DISTINCT user_pseudo_id) AS total_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'view_item_list') AS view_item_list_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'view_item') AS view_item_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'add_to_cart') AS add_to_cart_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS purchase_users
FROM hits
WHERE table_suffix BETWEEN '20250401' AND '20260131' AND market_id IS NOT NULL
GROUP BY date, market_id
HAVING bool_or(event_name IN ('view_item_list', 'view_item', 'add_to_cart', 'purchase'))
