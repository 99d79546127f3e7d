SELECT
    coalesce(lower(added.add_to_cart_type), '(not set)') AS add_to_cart_type,
    count(DISTINCT (added.session_pair, added.item_id)) AS carts,
    count(DISTINCT (added.session_pair, added.item_id)) FILTER (later.item_id IS NOT NULL) AS removed,
    removed / carts AS removal_rate
FROM hit_items AS added
LEFT JOIN hit_items AS later
    ON later.event_name = 'remove_from_cart' AND later.session_pair = added.session_pair
    AND later.item_id = added.item_id AND later.event_timestamp > added.event_timestamp
WHERE added.event_name = 'add_to_cart' AND added.session_pair IS NOT NULL AND added.item_id IS NOT NULL
GROUP BY 1
