SELECT
    user_pseudo_id,
    ga_session_id,
    min(event_timestamp) FILTER (event_name = 'add_to_cart') AS cart_timestamp,
    (max(event_timestamp) FILTER (event_name = 'purchase') > cart_timestamp) IS TRUE AS converted
FROM hits
WHERE session_pair IS NOT NULL
GROUP BY user_pseudo_id, ga_session_id
HAVING cart_timestamp >= epoch_us(TIMESTAMP '2026-01-01')
