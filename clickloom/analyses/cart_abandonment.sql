WITH carts AS (
    SELECT user_pseudo_id, session_pair, item_id, min(event_timestamp) AS added, min(month) AS month
    FROM hit_items
    WHERE event_name = 'add_to_cart' AND session_pair IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    cart.month,
    cart.item_id,
    count(DISTINCT cart.session_pair) AS carts,
    count(DISTINCT cart.session_pair) FILTER (sale.session_pair = cart.session_pair) AS bought_in_session,
    count(DISTINCT cart.session_pair) FILTER (sale.item_id IS NOT NULL) - bought_in_session AS bought_later,
    carts - bought_in_session - bought_later AS abandoned,
    abandoned / carts AS abandonment_rate
FROM carts AS cart
LEFT JOIN hit_items AS sale
    ON sale.event_name = 'purchase' AND sale.user_pseudo_id = cart.user_pseudo_id
    AND sale.item_id = cart.item_id AND sale.event_timestamp - added BETWEEN 1 AND 168 * 3600000000
GROUP BY cart.month, cart.item_id
