SELECT
    regexp_matches(page_location, '/categories/[^/]+/?([?]|$)') AS raw_category,
    regexp_matches(page_location, '/categories/.*/.+') AS raw_product,
    regexp_matches(page_location, '[?&]variationCode=') AS variation,
    'category' IN sections AS path_category,
    'product' IN sections AS path_product,
    count(DISTINCT page_location) AS addresses,
    count(DISTINCT user_pseudo_id || ' ' || event_timestamp) AS page_views,
    count(DISTINCT user_pseudo_id) AS users,
    min(page_location) AS example_address
FROM hits
WHERE is_view AND page_location IS NOT NULL
GROUP BY ALL
