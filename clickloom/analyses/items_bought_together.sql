WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets
    FROM (
        SELECT DISTINCT user_pseudo_id, order_id, item_id
        FROM hit_items
        WHERE event_name = 'purchase' AND user_pseudo_id || order_id || item_id IS NOT NULL
    )
)
SELECT
    a.item_id AS item_a,
    b.item_id AS item_b,
    count(*) AS pair_orders,
    a.baskets AS orders_a,
    b.baskets AS orders_b,
    pair_orders / orders_a AS confidence_a_to_b,
    pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT (user_pseudo_id, order_id)) FROM lines) / (orders_a * orders_b) AS lift
FROM lines AS a JOIN lines AS b USING (user_pseudo_id, order_id)
WHERE a.item_id < b.item_id
GROUP BY item_a, item_b, orders_a, orders_b
