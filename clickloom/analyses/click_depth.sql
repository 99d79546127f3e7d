WITH RECURSIVE moves AS (
    SELECT DISTINCT
        lag(path) OVER (PARTITION BY session_pair ORDER BY event_timestamp, path) AS source,
        path AS target
    FROM (
        SELECT DISTINCT session_pair, event_timestamp, coalesce(nullif(path, ''), '/') AS path
        FROM hits
        WHERE is_view AND session_pair IS NOT NULL AND regexp_matches(page_location, 'https?://[^/]')
    )
),
reached(page_path, depth, previous_path) USING KEY (page_path) AS (
    SELECT '/', 0, NULL::VARCHAR
    UNION ALL
    SELECT target, depth + 1, min(source)
    FROM reached JOIN moves ON source = page_path
    WHERE target NOT IN (SELECT page_path FROM recurring.reached)
    GROUP BY ALL
)
SELECT page_path, depth, previous_path
FROM (SELECT DISTINCT target AS page_path FROM moves)
LEFT JOIN reached USING (page_path)
