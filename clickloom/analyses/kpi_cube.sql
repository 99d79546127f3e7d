SELECT
    month,
    market AS market_id,
    region AS priority_region,
    count(DISTINCT user_pseudo_id) AS total_users,
    count(DISTINCT session_pair) AS sessions,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'add_to_cart') AS atc_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'begin_checkout') AS checkout_users,
    count(DISTINCT user_pseudo_id) FILTER (order_id IS NOT NULL) AS purchase_users,
    count(DISTINCT order_id) AS transactions
FROM (
    SELECT *, coalesce(market_id, '(not set)') AS market, coalesce(priority_region, '(not set)') AS region
    FROM hits
)
GROUP BY CUBE (month, market, region)
HAVING count(*) > 0
