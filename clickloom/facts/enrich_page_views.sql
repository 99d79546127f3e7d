WITH products AS (
    SELECT
        (user_pseudo_id, ga_session_id, join_key) AS place,
        max(item_id) AS item_sku, max(item_category) AS product_class,
        max(item_variant) AS super_class, max(line_of_business) AS line_of_business
    FROM hit_items
    WHERE is_view OR event_name IN ('view_item', 'add_to_cart')
    GROUP BY ALL
)
SELECT user_pseudo_id, ga_session_id, event_timestamp, join_key, products.* EXCLUDE (place)
FROM hits
LEFT JOIN products ON place IS NOT DISTINCT FROM (user_pseudo_id, ga_session_id, join_key)
WHERE is_view
