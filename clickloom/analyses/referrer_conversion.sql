WITH sessions AS (
    SELECT
        first(host ORDER BY event_timestamp, host NULLS LAST) AS first_host,
        bool_or(event_name = 'add_to_cart') AS added,
        count(order_id) > 0 AS ordered
    FROM (SELECT *, regexp_extract_all(lower(page_referrer), 'https?://([^/?#]+)', 1)[1] AS host FROM hits)
    WHERE session_pair IS NOT NULL
    GROUP BY session_pair
)
SELECT
    coalesce(first_host, '(direct)') AS referrer_host,
    count(*) AS sessions,
    count(*) FILTER (added) AS cart_sessions,
    count(*) FILTER (ordered) AS order_sessions,
    order_sessions / count(*) AS conversion_rate
FROM sessions
GROUP BY 1
