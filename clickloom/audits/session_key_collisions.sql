SELECT
    scheme,
    session_key,
    count(DISTINCT session_pair) AS sessions,
    min(user_pseudo_id) AS first_user,
    max(user_pseudo_id) AS last_user
FROM (
    SELECT
        *,
        unnest(['concatenated', 'number_only']) AS scheme,
        unnest([session_id, ga_session_id::VARCHAR]) AS session_key
    FROM hits
    WHERE session_pair IS NOT NULL
)
GROUP BY ALL
HAVING sessions > 1
