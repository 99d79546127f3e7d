WITH paused AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER in_order AS pause
    FROM hits
    WHERE user_pseudo_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000000) OVER so_far AS session_number
    FROM paused
    WINDOW so_far AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
)
SELECT
    user_pseudo_id,
    session_number,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp,
    count(DISTINCT (event_timestamp, event_name)) AS hits,
    count(DISTINCT ga_session_id) AS logged_sessions,
    bool_or(event_name = 'purchase') AS has_purchase
FROM numbered
GROUP BY ALL
