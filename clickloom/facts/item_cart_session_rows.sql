SELECT DISTINCT date, market_id, item_category, item_name, lower(source) AS add_to_cart_type, session_id
FROM hit_items
JOIN cart_sources ON lower(source) = lower(hit_items.add_to_cart_type)
WHERE table_suffix BETWEEN '20250805' AND '20260131' AND event_name = 'add_to_cart'
