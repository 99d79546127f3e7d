WITH selected AS (FROM hits WHERE table_suffix BETWEEN '20250501' AND '20260131'),
firsts AS (
    SELECT DISTINCT ON (user_pseudo_id) user_pseudo_id, event_timestamp, market_id, date
    FROM selected
    WHERE is_checkout_error
    ORDER BY event_timestamp, market_id NULLS LAST, date
)
SELECT
    date AS first_error_date,
    market_id,
    count(user_pseudo_id) AS total_users_with_error,
    count(*) FILTER (EXISTS (
        FROM selected AS later
        WHERE later.event_name = 'purchase' AND later.user_pseudo_id = firsts.user_pseudo_id
            AND later.event_timestamp > firsts.event_timestamp
    )) AS recovered_users
FROM firsts
GROUP BY date, market_id
