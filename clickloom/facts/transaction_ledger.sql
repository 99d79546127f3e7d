SELECT DISTINCT ON (order_id)
    order_id AS transaction_id,
    date,
    event_timestamp AS purchase_timestamp,
    user_pseudo_id,
    purchase_revenue AS revenue,
    count(DISTINCT event_timestamp) OVER all_sends AS sends,
    count(*) OVER all_sends AS logged_rows,
    coalesce(sum(purchase_revenue) OVER all_sends, 0) AS logged_revenue
FROM hits
WHERE event_name = 'purchase' AND order_id IS NOT NULL
WINDOW all_sends AS (PARTITION BY order_id)
ORDER BY event_timestamp, purchase_revenue DESC NULLS LAST, user_pseudo_id NULLS LAST, date
