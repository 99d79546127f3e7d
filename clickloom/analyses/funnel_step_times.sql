WITH RECURSIVE steps AS (
    SELECT DISTINCT
        session_pair, event_name, event_timestamp,
        list_position(['view_item', 'add_to_cart', 'view_cart', 'begin_checkout', 'purchase'], event_name) AS place
    FROM hits
    WHERE session_pair IS NOT NULL
),
reached AS (
    SELECT session_pair, event_name, place, min(event_timestamp) AS time, NULL::BIGINT AS seconds
    FROM steps
    WHERE place = 1
    GROUP BY ALL
    UNION ALL
    SELECT
        steps.session_pair, steps.event_name, steps.place,
        min(event_timestamp), min(event_timestamp - time) // 1000000
    FROM reached
    JOIN steps ON steps.session_pair = reached.session_pair AND steps.place = reached.place + 1
        AND event_timestamp > time
    GROUP BY ALL
)
SELECT
    event_name AS step,
    count(*) AS sessions,
    quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds
FROM reached
WHERE place > 1
GROUP BY event_name
