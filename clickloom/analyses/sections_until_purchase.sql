WITH sessions AS (
    SELECT session_pair AS session, min(event_timestamp) FILTER (event_name = 'purchase') AS bought
    FROM hits
    WHERE session_pair IS NOT NULL
    GROUP BY session_pair
)
SELECT
    coalesce(list(section ORDER BY event_timestamp, path) FILTER (section IS NOT NULL), []) AS sections,
    bought IS NOT NULL AS won
FROM sessions
LEFT JOIN session_views ON session_pair = session AND (event_timestamp > bought) IS NOT TRUE
GROUP BY session, bought
