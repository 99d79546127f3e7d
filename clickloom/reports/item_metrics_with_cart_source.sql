WITH additions AS (
    SELECT
        date, market_id, item_category, item_name, lower(source) AS source,
        count(DISTINCT [session_id]) AS sessions
    FROM hit_items
    JOIN cart_sources ON lower(source) = lower(add_to_cart_type)
    WHERE table_suffix BETWEEN '20250805' AND '20260131' AND event_name = 'add_to_cart'
    GROUP BY ALL
),
both_sides AS (
    SELECT
        date,
        source,
        upper(regexp_replace(
            COLUMNS(['market_id', 'item_category', 'item_name']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        )),
        coalesce(sum(COLUMNS(['sessions', 'view_item_sessions', 'sessions_purchase', 'item_revenue'])), 0)
    FROM (FROM additions UNION ALL BY NAME FROM item_sessions_market)
    GROUP BY ALL
)
SELECT
    date, market_id, carts.source AS add_to_cart_type, item_category, item_name,
    figures.view_item_sessions::BIGINT AS view_item_sessions,
    coalesce(carts.sessions, 0)::BIGINT AS sessions_add_to_cart,
    figures.sessions_purchase::BIGINT AS sessions_purchase,
    figures.item_revenue
FROM (FROM both_sides WHERE source IS NULL) AS figures
LEFT JOIN (FROM both_sides WHERE source IS NOT NULL) AS carts
    USING (date, market_id, item_category, item_name)
