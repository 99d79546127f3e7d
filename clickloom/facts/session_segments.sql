SELECT user_pseudo_id, ga_session_id, segment, min(event_timestamp) AS entered_timestamp
FROM (SELECT *, unnest(segments) AS segment FROM hits)
WHERE session_pair IS NOT NULL
GROUP BY ALL
