SELECT list(path ORDER BY event_timestamp, path) AS paths
FROM (
    SELECT DISTINCT session_pair, event_timestamp, coalesce(nullif(path, ''), '/') AS path
    FROM hits
    WHERE is_view AND session_pair IS NOT NULL AND regexp_matches(page_location, 'https?://[^/]')
)
GROUP BY session_pair
