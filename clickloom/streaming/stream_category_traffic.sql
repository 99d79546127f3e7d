SELECT
    date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start,
    master_category,
    category_lookup,
    count(*) FILTER (is_view) AS page_views,
    count(*) FILTER (event_name = 'add_to_cart') AS cart_additions
FROM hits
JOIN page_labels ON page_labels.page_location IS NOT DISTINCT FROM hits.page_location
WHERE is_view OR event_name = 'add_to_cart'
GROUP BY 1, 2, 3
