WITH errors AS (
    SELECT
        user_pseudo_id,
        error_id,
        min(event_timestamp) AS first_error_timestamp,
        first(market_id ORDER BY event_timestamp, market_id NULLS LAST) AS market_id,
        count(DISTINCT event_timestamp) AS occurrences
    FROM (SELECT *, unnest(error_ids) AS error_id FROM hits)
    WHERE user_pseudo_id IS NOT NULL AND error_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    errors.*,
    min(hits.event_timestamp) AS next_purchase_timestamp,
    min(hits.event_timestamp - first_error_timestamp) // 1000000 AS seconds_to_recover
FROM errors
LEFT JOIN hits ON event_name = 'purchase' AND hits.user_pseudo_id = errors.user_pseudo_id
    AND event_timestamp > first_error_timestamp
GROUP BY ALL
