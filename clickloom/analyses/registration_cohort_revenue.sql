WITH registrants AS (
    SELECT user_pseudo_id AS registrant, min(date) AS registration_date
    FROM hits
    WHERE user_pseudo_id IS NOT NULL AND form_step IN ('registration complete', 'registration_complete')
    GROUP BY ALL
)
SELECT
    registration_date,
    count(DISTINCT registrant) AS registered_users,
    count(DISTINCT user_pseudo_id) FILTER (date = registration_date) AS buyers_same_day,
    count(DISTINCT user_pseudo_id) FILTER (date <= registration_date + 7) AS buyers_7d,
    count(DISTINCT user_pseudo_id) AS buyers_30d,
    count(order_id) AS orders_30d,
    coalesce(sum(revenue), 0) AS revenue_30d
FROM registrants
LEFT JOIN user_orders ON user_pseudo_id = registrant AND date - registration_date BETWEEN 0 AND 30
GROUP BY registration_date
