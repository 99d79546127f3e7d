WITH selected AS (
    FROM hits
    WHERE table_suffix BETWEEN '20250101' AND '20260131' AND hostname = 'www.shop.example.com'
        AND (is_view OR event_name IN ('add_to_cart', 'view_cart', 'begin_checkout', 'purchase'))
),
seen AS (
    SELECT DISTINCT date, user_pseudo_id, session_id
    FROM selected
    WHERE is_view AND regexp_matches(page_location, '/categories/.*/.+')
        AND NOT regexp_matches(page_location, '[?&]variationCode=')
)
SELECT
    seen.*,
    count(DISTINCT order_id) AS transactions,
    count(*) FILTER (event_name = 'view_cart') > 0 AS has_view_cart,
    count(*) FILTER (event_name = 'add_to_cart') > 0 AS has_add_to_cart,
    count(*) FILTER (event_name = 'begin_checkout') > 0 AS has_begin_checkout
FROM seen LEFT JOIN selected USING (session_id)
GROUP BY ALL
