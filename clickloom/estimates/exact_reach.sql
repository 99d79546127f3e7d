WITH periods AS (
    SELECT
        *,
        unnest(['day', 'week', 'month', 'all']) AS grain,
        unnest([date, date_trunc('week', date)::DATE, month, min(date) OVER ()]) AS period_start
    FROM hits
)
SELECT
    grain,
    period_start,
    count(DISTINCT date) AS days,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT session_pair) AS sessions
FROM periods
GROUP BY ALL
