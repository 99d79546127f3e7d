SELECT
    date, market_id, item_name, item_category, add_to_cart_type,
    sum(quantity)::BIGINT AS item_add_to_cart,
    count(*) AS add_to_cart_events
FROM hit_items
WHERE table_suffix BETWEEN '20250501' AND '20260131'
GROUP BY ALL
