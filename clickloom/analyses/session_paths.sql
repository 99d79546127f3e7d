SELECT list(path ORDER BY event_timestamp, path) AS paths
FROM session_views
GROUP BY session_pair
