WITH bought AS (
    SELECT
        user_pseudo_id, order_id AS transaction_id, item_id,
        min(event_timestamp) AS purchase_timestamp, max(quantity * price) AS revenue
    FROM hit_items
    WHERE event_name = 'purchase' AND user_pseudo_id || order_id || item_id IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (bought.user_pseudo_id, transaction_id, bought.item_id)
    bought.*,
    cart.event_timestamp AS cart_timestamp,
    if(cart.item_id IS NULL, '(no cart)', coalesce(lower(cart.add_to_cart_type), '(not set)')) AS add_to_cart_type
FROM bought
LEFT JOIN hit_items AS cart
    ON cart.event_name = 'add_to_cart' AND cart.user_pseudo_id = bought.user_pseudo_id
    AND cart.item_id = bought.item_id
    AND purchase_timestamp - cart.event_timestamp BETWEEN 0 AND 720 * 3600000000
ORDER BY cart.event_timestamp DESC, lower(cart.add_to_cart_type) DESC NULLS LAST
