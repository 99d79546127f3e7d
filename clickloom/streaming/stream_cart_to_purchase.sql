SELECT
    cart.user_pseudo_id,
    cart.ga_session_id,
    cart.event_timestamp AS cart_timestamp,
    min(sale.event_timestamp) AS purchase_timestamp,
    purchase_timestamp IS NULL AS abandoned
FROM hits AS cart
LEFT JOIN hits AS sale
    ON sale.event_name = 'purchase' AND sale.session_pair = cart.session_pair
    AND sale.event_timestamp - cart.event_timestamp BETWEEN 1 AND 3600000000
WHERE cart.event_name = 'add_to_cart' AND cart.session_pair IS NOT NULL
GROUP BY 1, 2, 3
