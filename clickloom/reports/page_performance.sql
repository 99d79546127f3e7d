WITH products AS (
    SELECT
        (user_pseudo_id, ga_session_id, join_key) AS place,
        max(line_of_business) AS line_of_business, max(item_id) AS item_sku,
        max(item_category) AS product_class, max(item_variant) AS super_class
    FROM hit_items
    WHERE table_suffix BETWEEN '20251201' AND '20260131'
        AND (is_view OR event_name IN ('view_item', 'add_to_cart'))
    GROUP BY ALL
),
selected AS (
    SELECT *, bool_or(event_name = 'add_to_cart') OVER (PARTITION BY session_id) AS added
    FROM hits
    WHERE table_suffix BETWEEN '20251201' AND '20260131'
)
SELECT
    date, market_id, priority_region,
    products.* EXCLUDE (place),
    page_labels.* EXCLUDE (page_location),
    selected.page_location, page_title,
    count(DISTINCT session_id) AS total_sessions_on_page,
    count(DISTINCT user_pseudo_id || event_timestamp) AS total_page_views,
    count(DISTINCT session_id) FILTER (added) AS sessions_that_added_to_cart
FROM selected
JOIN page_labels ON page_labels.page_location IS NOT DISTINCT FROM selected.page_location
LEFT JOIN products ON place IS NOT DISTINCT FROM (user_pseudo_id, ga_session_id, join_key)
WHERE is_view
GROUP BY ALL
