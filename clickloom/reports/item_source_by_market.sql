SELECT
    date, market_id, item_name, item_category, add_to_cart_type,
    count(DISTINCT session_pair) FILTER (event_name = 'add_to_cart') AS sessions_add_to_cart,
    count(DISTINCT session_pair) FILTER (event_name = 'view_item') AS sessions_view_item
FROM hit_items
WHERE table_suffix BETWEEN '20250809' AND '20260131' AND ga_session_id IS NOT NULL
    AND event_name IN ('add_to_cart', 'view_item')
GROUP BY ALL
