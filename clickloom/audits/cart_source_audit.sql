SELECT
    month,
    add_to_cart_type,
    coalesce(add_to_cart_type IN (FROM cart_sources), false) AS in_exact_list,
    coalesce(lower(add_to_cart_type) IN (SELECT lower(source) FROM cart_sources), false) AS in_folded_list,
    count(*) AS item_rows,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS row_share
FROM hit_items
WHERE event_name = 'add_to_cart'
GROUP BY month, add_to_cart_type
