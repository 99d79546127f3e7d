WITH searches AS (
    SELECT
        user_pseudo_id,
        session_pair,
        coalesce(nullif(trim(regexp_replace(lower(search_term), '[\t-\r\x85\pZ]+', ' ', 'g')), ''), '(not set)') AS term,
        min(event_timestamp) AS searched
    FROM hits
    WHERE event_name = 'view_search_results' AND session_pair IS NOT NULL
    GROUP BY ALL
)
SELECT
    term AS search_term,
    count(DISTINCT searches.session_pair) AS sessions,
    count(DISTINCT searches.user_pseudo_id) AS users,
    count(DISTINCT later.session_pair) FILTER (event_name = 'view_item') AS view_sessions,
    count(DISTINCT later.session_pair) FILTER (event_name = 'add_to_cart') AS cart_sessions,
    count(DISTINCT later.session_pair) FILTER (event_name = 'purchase') AS purchase_sessions,
    purchase_sessions / sessions AS conversion_rate
FROM searches
LEFT JOIN hits AS later ON later.session_pair = searches.session_pair AND later.event_timestamp > searched
GROUP BY term
