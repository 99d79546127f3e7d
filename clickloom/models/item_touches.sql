SELECT DISTINCT user_pseudo_id, item_id, date < '2026-01-01' AS is_history
FROM hit_items
WHERE user_pseudo_id IS NOT NULL AND item_id IS NOT NULL
    AND event_name IN ('view_item', 'add_to_cart', 'purchase')
