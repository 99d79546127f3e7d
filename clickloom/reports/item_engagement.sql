WITH viewed AS (
    SELECT date, market_id, session_id, item.item_name, item.item_category
    FROM (SELECT *, unnest(if(len(items) > 0, items, [NULL])) AS item FROM hits)
    WHERE table_suffix BETWEEN '20250501' AND '20260131' AND event_name = 'view_item'
),
sourced AS (
    SELECT date, session_id, item_name, item_category, add_to_cart_type
    FROM hit_items
    WHERE table_suffix BETWEEN '20250501' AND '20260131' AND add_to_cart_type IN (FROM cart_sources)
),
combined AS (
    SELECT
        date, market_id, item_name, item_category, add_to_cart_type, duration_seconds,
        (
            SELECT count(*) FROM item_interactions AS click
            WHERE click.date = viewed.date AND click.session_id = viewed.session_id
                AND link_classes = 'product-details__info-link scroll-to-link'
        ) AS info_link_clicks
    FROM viewed NATURAL LEFT JOIN item_durations NATURAL LEFT JOIN sourced
)
SELECT *, if(duration_seconds >= 10 AND info_link_clicks >= 2, 1, 0) AS passed_filters_flag
FROM combined
