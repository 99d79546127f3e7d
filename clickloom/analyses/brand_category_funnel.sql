WITH in_context AS (
    SELECT
        user_pseudo_id, session_pair, is_view, page_location,
        bool_or(event_name = 'add_to_cart') OVER whole_session AS added,
        bool_or(event_name = 'begin_checkout') OVER whole_session AS began,
        count(order_id) OVER whole_session > 0 AS ordered
    FROM hits
    WHERE session_pair IS NOT NULL
    WINDOW whole_session AS (PARTITION BY session_pair)
)
SELECT
    master_category,
    coalesce(pdp_brand, 'Non-Brand') AS pdp_brand,
    count(DISTINCT session_pair) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT session_pair) FILTER (added) AS cart_sessions,
    count(DISTINCT session_pair) FILTER (began) AS checkout_sessions,
    count(DISTINCT session_pair) FILTER (ordered) AS order_sessions,
    order_sessions / sessions AS conversion_rate
FROM in_context JOIN page_labels USING (page_location)
WHERE is_view AND regexp_matches(page_location, '/categories/.*/.+')
    AND NOT regexp_matches(page_location, '[?&]variationCode=')
GROUP BY 1, 2
