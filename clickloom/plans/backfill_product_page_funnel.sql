WITH in_context AS (
    SELECT
        date, user_pseudo_id, session_id, is_view, page_location,
        list(DISTINCT event_name) FILTER (session_id IS NOT NULL) OVER whole_session AS did,
        count(DISTINCT order_id) FILTER (session_id IS NOT NULL) OVER whole_session AS orders
    FROM hits
    WHERE table_suffix = event_date AND hostname = 'www.shop.example.com'
        AND (is_view OR event_name IN ('add_to_cart', 'view_cart', 'begin_checkout', 'purchase'))
    WINDOW whole_session AS (PARTITION BY session_id)
),
cohort AS (
    SELECT DISTINCT ON (date, user_pseudo_id, session_id) *
    FROM in_context
    WHERE is_view AND regexp_matches(page_location, '/categories/.*/.+')
        AND NOT regexp_matches(page_location, '[?&]variationCode=')
)
SELECT
    date,
    count(DISTINCT user_pseudo_id) AS total_users,
    count(DISTINCT session_id) AS total_sessions,
    count(DISTINCT user_pseudo_id) FILTER ('view_cart' IN did) AS users_with_view_cart,
    count(DISTINCT user_pseudo_id) FILTER ('add_to_cart' IN did) AS users_with_add_to_cart,
    count(DISTINCT user_pseudo_id) FILTER ('begin_checkout' IN did) AS users_with_begin_checkout,
    count(DISTINCT user_pseudo_id) FILTER (orders > 0) AS users_with_transaction,
    sum(orders)::BIGINT AS total_transactions
FROM cohort
GROUP BY date
