SELECT
    date, event_timestamp, event_name, user_pseudo_id, item_position::INTEGER AS item_position,
    item_id, item_name, item_category, item_variant, quantity,
    try_cast(price AS DECIMAL(38, 9)) AS price,
    add_to_cart_type, line_of_business, sku_number AS item_sku
FROM (FROM hit_items UNION ALL BY NAME FROM hits WHERE coalesce(len(items), 0) = 0)
