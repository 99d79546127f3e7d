SELECT
    user_pseudo_id,
    count(DISTINCT event_timestamp) FILTER (event_name = 'page_view') AS page_views,
    count(DISTINCT event_timestamp) FILTER (event_name = 'view_search_results') AS searches,
    count(DISTINCT event_timestamp) FILTER (event_name = 'view_item') AS item_views,
    count(DISTINCT event_timestamp) FILTER (event_name = 'add_to_cart') AS cart_additions,
    count(DISTINCT event_timestamp) FILTER (event_name = 'purchase') AS purchases
FROM hits
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
