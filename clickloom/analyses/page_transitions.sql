SELECT
    path AS from_path,
    to_path,
    count(*) AS moves,
    count(DISTINCT session_pair) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY path) AS share
FROM (
    SELECT *, lead(path) OVER (PARTITION BY session_pair ORDER BY event_timestamp, path) AS to_path
    FROM session_views
)
GROUP BY path, to_path
