SELECT date, session_id, add_to_cart_type, item_name, item_category
FROM hit_items
WHERE table_suffix BETWEEN '20250501' AND '20260131'
    AND add_to_cart_type || item_name || item_category IS NOT NULL
