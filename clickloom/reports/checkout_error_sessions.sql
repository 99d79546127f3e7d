WITH numbers AS (
    SELECT
        market_id, date, list(event_name) AS did, bool_or(is_checkout_error) AS erred,
        ga_session_id IS NOT NULL AND 'begin_checkout' IN did AS began
    FROM hits
    WHERE table_suffix BETWEEN '20250915' AND '20260131'
    GROUP BY market_id, date, ga_session_id
)
SELECT
    market_id,
    date,
    count(*) FILTER (began) AS total_checkout_sessions,
    count(*) FILTER (began AND erred) AS sessions_with_error,
    count(*) FILTER (began AND 'add_payment_info' IN did) AS sessions_with_payment_info,
    count(*) FILTER (began AND 'purchase' IN did) AS sessions_with_purchase
FROM numbers
GROUP BY ALL
