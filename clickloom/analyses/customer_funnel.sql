WITH RECURSIVE links AS (
    SELECT DISTINCT user_pseudo_id AS browser, nullif(user_id, '') AS account
    FROM hits
    WHERE user_pseudo_id IS NOT NULL
),
reached(origin, browser) AS (
    SELECT browser, browser FROM links
    UNION
    SELECT origin, other.browser
    FROM reached
    JOIN links AS own USING (browser)
    JOIN links AS other ON other.account = own.account
)
SELECT
    month,
    count(DISTINCT user_pseudo_id) AS browsers,
    count(DISTINCT customer) AS customers,
    count(DISTINCT customer) FILTER (event_name = 'view_item_list') AS view_item_list_customers,
    count(DISTINCT customer) FILTER (event_name = 'view_item') AS view_item_customers,
    count(DISTINCT customer) FILTER (event_name = 'add_to_cart') AS add_to_cart_customers,
    count(DISTINCT customer) FILTER (event_name = 'purchase') AS purchase_customers
FROM hits
JOIN (SELECT origin, min(browser) AS customer FROM reached GROUP BY origin) ON origin = user_pseudo_id
GROUP BY month
