SELECT
    join_key,
    path AS page_path,
    regexp_replace(page_location, '^https?://[^/]+', '') AS full_path,
    count(DISTINCT user_pseudo_id || ' ' || event_timestamp) AS page_views,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT session_pair) AS sessions
FROM hits
WHERE is_view
GROUP BY ALL
