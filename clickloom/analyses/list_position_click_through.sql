WITH shown AS (
    SELECT DISTINCT session_pair, item_id, event_timestamp, item_position
    FROM hit_items
    WHERE event_name = 'view_item_list' AND session_pair IS NOT NULL AND item_id IS NOT NULL
)
SELECT
    (item_position + 1)::INTEGER AS list_position,
    count(*) AS impressions,
    count(*) FILTER (EXISTS (
        FROM hit_items AS later
        WHERE later.event_name = 'view_item' AND later.session_pair = shown.session_pair
            AND later.item_id = shown.item_id
            AND later.event_timestamp - shown.event_timestamp BETWEEN 1 AND 1800000000
    )) AS opened,
    opened / impressions AS click_through_rate
FROM shown
GROUP BY item_position
