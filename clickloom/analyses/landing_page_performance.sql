WITH sessions AS (
    SELECT session_pair, first(path ORDER BY event_timestamp, path) AS landing_path, count(*) AS seen
    FROM session_views
    GROUP BY session_pair
)
SELECT
    landing_path,
    count(*) AS sessions,
    count(*) FILTER (seen = 1) AS single_view_sessions,
    count(*) FILTER (session_pair IN (SELECT session_pair FROM hits WHERE event_name = 'add_to_cart')) AS cart_sessions,
    count(*) FILTER (session_pair IN (SELECT session_pair FROM hits WHERE order_id IS NOT NULL)) AS order_sessions,
    avg(seen) AS views_per_session
FROM sessions
GROUP BY landing_path
