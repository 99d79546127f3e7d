WITH views AS (
    SELECT DISTINCT session_id, date, event_timestamp, item_name, item_category
    FROM hit_items WHERE event_name = 'view_item' AND session_id IS NOT NULL
),
shown AS (SELECT session_id, event_timestamp FROM hits WHERE is_view OR event_name = 'view_item'),
ends AS (SELECT session_id, max(event_timestamp) AS last_event FROM hits GROUP BY session_id)
SELECT
    views.session_id, item_name, item_category, date,
    (sum(coalesce(shown.event_timestamp, last_event) - views.event_timestamp) // 1000000)::BIGINT
        AS duration_seconds
FROM views
JOIN ends USING (session_id)
ASOF LEFT JOIN shown
    ON views.session_id = shown.session_id AND views.event_timestamp < shown.event_timestamp
GROUP BY ALL
