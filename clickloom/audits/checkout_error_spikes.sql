WITH checkouts AS (
    SELECT date, market_id, bool_or(is_checkout_error) AS erred
    FROM hits
    WHERE session_pair IS NOT NULL
    GROUP BY date, market_id, session_pair
    HAVING bool_or(event_name = 'begin_checkout')
),
days AS (
    SELECT date, market_id, count(*) AS sessions, count(*) FILTER (erred) AS errors
    FROM checkouts
    GROUP BY ALL
)
SELECT
    today.date,
    today.market_id,
    today.sessions AS checkout_sessions,
    today.errors AS error_sessions,
    today.errors / today.sessions AS error_rate,
    sum(earlier.errors) / sum(earlier.sessions) AS baseline_rate,
    coalesce(
        today.errors >= 3 AND today.errors * sum(earlier.sessions) >= 2 * sum(earlier.errors) * today.sessions,
        false
    ) AS is_spike
FROM days AS today
LEFT JOIN days AS earlier
    ON earlier.market_id IS NOT DISTINCT FROM today.market_id AND today.date - earlier.date BETWEEN 1 AND 28
GROUP BY today.date, today.market_id, today.sessions, today.errors
