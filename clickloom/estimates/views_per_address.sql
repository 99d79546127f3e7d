SELECT page_location, count(*) AS page_views
FROM hits
WHERE is_view AND page_location IS NOT NULL
GROUP BY page_location
