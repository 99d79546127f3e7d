WITH rates AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY user_pseudo_id ORDER BY event_timestamp
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS in_minute,
        count(*) OVER (PARTITION BY user_pseudo_id, date) AS in_day
    FROM (SELECT DISTINCT user_pseudo_id, date, event_timestamp, event_name FROM hits)
    WHERE user_pseudo_id IS NOT NULL
)
SELECT
    user_pseudo_id,
    count(*) AS hits,
    max(in_minute) AS peak_minute_hits,
    max(in_day) AS peak_day_hits,
    count(DISTINCT date) AS active_days,
    count(*) / sum(count(*)) OVER () AS hit_share,
    peak_minute_hits >= 15 OR peak_day_hits >= 100 AS robot_like
FROM rates
GROUP BY user_pseudo_id
