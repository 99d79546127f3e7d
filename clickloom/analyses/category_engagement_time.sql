WITH reports AS (
    SELECT DISTINCT session_pair, event_timestamp, engaged_msec, master_category, category_lookup
    FROM hits
    JOIN page_labels ON page_labels.page_location IS NOT DISTINCT FROM hits.page_location
    WHERE engaged_msec > 0 AND session_pair IS NOT NULL
)
SELECT
    master_category,
    category_lookup,
    count(DISTINCT session_pair) AS sessions,
    sum(engaged_msec) / 1000 AS engaged_seconds,
    engaged_seconds / sessions AS seconds_per_session
FROM reports
GROUP BY master_category, category_lookup
