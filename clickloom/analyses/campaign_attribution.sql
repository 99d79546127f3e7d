WITH touches AS (
    SELECT DISTINCT
        user_pseudo_id, event_timestamp,
        regexp_replace(
            regexp_extract(lower(page_location), '[?&]utm_campaign=([^&#]*)', 1),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ) AS tag
    FROM hits WHERE is_view AND tag <> ''
),
orders AS (
    SELECT
        user_pseudo_id AS buyer, order_id, min(event_timestamp) AS placed,
        coalesce(max(purchase_revenue) FILTER (isfinite(purchase_revenue)), 0) AS revenue
    FROM hits WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY ALL
),
credited AS (
    SELECT
        orders.*, coalesce(tag, '(none)') AS campaign,
        row_number() OVER (PARTITION BY buyer, order_id ORDER BY event_timestamp, tag) AS place,
        count(*) OVER (PARTITION BY buyer, order_id) AS places
    FROM orders LEFT JOIN touches
        ON user_pseudo_id = buyer AND placed - event_timestamp BETWEEN 0 AND 720 * 3600000000
)
SELECT
    campaign, count(DISTINCT (buyer, order_id)) AS orders,
    sum(if(place = 1, revenue, 0)) AS first_touch_revenue,
    sum(if(place = places, revenue, 0)) AS last_touch_revenue,
    sum(revenue / places) AS linear_revenue
FROM credited GROUP BY campaign
