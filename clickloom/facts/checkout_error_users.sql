SELECT DISTINCT ON (user_pseudo_id)
    user_pseudo_id,
    date AS first_error_date,
    event_timestamp AS first_error_timestamp,
    market_id,
    EXISTS (
        FROM hits AS later
        WHERE later.table_suffix BETWEEN '20250501' AND '20260131' AND later.event_name = 'purchase'
            AND later.user_pseudo_id = hits.user_pseudo_id AND later.event_timestamp > hits.event_timestamp
    ) AS recovered
FROM hits
WHERE table_suffix BETWEEN '20250501' AND '20260131' AND is_checkout_error AND user_pseudo_id IS NOT NULL
ORDER BY event_timestamp, market_id NULLS LAST, date
