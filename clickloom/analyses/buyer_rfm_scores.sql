WITH buyers AS (
    SELECT
        user_pseudo_id,
        ((SELECT max(date) FROM hits) - max(date))::INTEGER AS recency_days,
        count(*) AS orders,
        sum(round(revenue::DECIMAL(28, 9) * 100))::BIGINT AS revenue_cents
    FROM user_orders
    GROUP BY user_pseudo_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers
