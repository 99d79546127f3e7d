WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day FROM hits
),
active AS (
    SELECT DISTINCT user_pseudo_id, date AS active_day
    FROM hits
    WHERE event_name IN ('user_engagement', 'session_start')
)
SELECT
    day AS date,
    count(DISTINCT user_pseudo_id) FILTER (active_day = day) AS active_1d,
    count(DISTINCT user_pseudo_id) FILTER (active_day > day - 7) AS active_7d,
    count(DISTINCT user_pseudo_id) AS active_28d,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM calendar LEFT JOIN active ON active_day BETWEEN day - 27 AND day
GROUP BY day
