WITH selected AS (
    FROM (FROM hits UNION ALL BY NAME FROM hit_items)
    WHERE table_suffix BETWEEN '20250201' AND '20260131' AND hostname = 'www.shop.example.com'
        AND (is_view OR event_name IN (
            'view_search_results', 'view_item', 'add_to_cart', 'view_cart', 'begin_checkout', 'purchase'
        ))
),
products AS (
    SELECT
        (user_pseudo_id, session_id, join_key) AS place,
        max(line_of_business) AS line, max(item_category) AS class,
        max(item_variant) AS variant, max(item_id) AS sku
    FROM selected
    GROUP BY ALL
),
visits AS (
    SELECT
        date, user_pseudo_id, session_id,
        [coalesce(label, '(not set)') FOR label IN [
            max(market_id), max(priority_region), max(line), max(class),
            max(variant), max(sku), max(page_title), max(page_location)
        ]] AS labels,
        list(event_name) AS did,
        count(order_id) > 0 AS ordered,
        unnest(list_distinct(flatten(list(segments)))) AS segment
    FROM selected
    JOIN products ON place IS NOT DISTINCT FROM (user_pseudo_id, session_id, join_key)
    GROUP BY date, user_pseudo_id, session_id
)
SELECT
    date, labels[1] AS market_id, labels[2] AS priority_region, labels[3] AS line_of_business,
    labels[4] AS product_class, labels[5] AS super_class, labels[6] AS item_sku,
    segment, labels[7] AS page_title, labels[8] AS page_location,
    count(DISTINCT user_pseudo_id) AS total_users,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_pseudo_id) FILTER ('add_to_cart' IN did) AS atc_users,
    count(DISTINCT user_pseudo_id) FILTER ('begin_checkout' IN did) AS checkout_users,
    count(DISTINCT user_pseudo_id) FILTER (ordered) AS purchase_users
FROM visits
GROUP BY date, labels, segment
