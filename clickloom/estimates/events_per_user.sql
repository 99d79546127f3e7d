SELECT
    user_pseudo_id,
    count(*) AS events,
    count(DISTINCT ga_session_id) AS sessions,
    count(*) FILTER (event_name = 'purchase') AS purchase_events
FROM hits
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
