WITH stacked AS (
    SELECT date, market_id, item_category, item_name, event_name, session_pair
    FROM hit_items
    WHERE event_name IN ('view_item', 'purchase')
    UNION ALL BY NAME
    FROM item_sessions_market
),
compared AS (
    SELECT
        date,
        upper(regexp_replace(
            COLUMNS(['market_id', 'item_category', 'item_name']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        )),
        CASE count(event_name) WHEN 0 THEN 'table_only' WHEN count(*) THEN 'events_only' ELSE 'both' END AS side,
        (sum(coalesce(view_item_sessions, 0)) FILTER (event_name IS NULL))::BIGINT AS table_views,
        (sum(coalesce(sessions_purchase, 0)) FILTER (event_name IS NULL))::BIGINT AS table_purchases,
        if(count(event_name) = 0, NULL, count(DISTINCT session_pair) FILTER (event_name = 'view_item')) AS event_views,
        if(count(event_name) = 0, NULL, count(DISTINCT session_pair) FILTER (event_name = 'purchase')) AS event_purchases
    FROM stacked
    GROUP BY ALL
)
SELECT *, side = 'both' AND table_views = event_views AND table_purchases = event_purchases AS agrees
FROM compared
