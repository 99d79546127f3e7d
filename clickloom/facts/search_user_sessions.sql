SELECT
    date, user_pseudo_id, session_id,
    bool_or(event_name = 'add_to_cart') AS has_add_to_cart,
    bool_or(event_name = 'view_cart') AS has_view_cart,
    bool_or(event_name = 'begin_checkout') AS has_begin_checkout,
    count(order_id) > 0 AS has_transaction
FROM hits
WHERE table_suffix BETWEEN '20250101' AND '20260131' AND hostname = 'www.shop.example.com'
    AND user_pseudo_id IS NOT NULL
GROUP BY date, user_pseudo_id, session_id
QUALIFY bool_or(bool_or(event_name = 'view_search_results')) OVER (PARTITION BY date, user_pseudo_id)
