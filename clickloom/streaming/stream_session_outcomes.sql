WITH paused AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER in_order AS pause
    FROM hits
    WHERE user_pseudo_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER so_far AS visit
    FROM paused
    WINDOW so_far AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
)
SELECT
    user_pseudo_id,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp,
    count(*) AS events,
    bool_or(event_name = 'add_to_cart') AS has_add_to_cart,
    bool_or(event_name = 'begin_checkout') AS has_begin_checkout,
    count(DISTINCT order_id) AS transactions
FROM numbered
GROUP BY user_pseudo_id, visit
