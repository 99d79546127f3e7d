WITH led AS (
    SELECT DISTINCT ON (cart.session_pair, cart.event_timestamp, cart.path)
        cart.session_pair, seen.path AS leading_path, cart.event_timestamp - seen.event_timestamp AS waited
    FROM hits AS cart
    LEFT JOIN session_views AS seen
        ON seen.session_pair = cart.session_pair AND seen.event_timestamp < cart.event_timestamp
        AND seen.path <> cart.path
    WHERE cart.event_name = 'add_to_cart' AND cart.session_pair IS NOT NULL
    ORDER BY seen.event_timestamp DESC, seen.path DESC
)
SELECT
    leading_path,
    count(*) AS additions,
    count(DISTINCT session_pair) AS sessions,
    avg(waited) / 1000000 AS mean_seconds
FROM led
GROUP BY leading_path
