WITH counted AS (
    SELECT
        month,
        upper(regexp_replace(market_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS market,
        item_id,
        count(DISTINCT session_pair) FILTER (event_name = 'add_to_cart') AS cart_sessions,
        count(DISTINCT session_pair) FILTER (event_name = 'view_item') AS view_sessions
    FROM hit_items
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    month,
    market AS market_id,
    (row_number() OVER (PARTITION BY month, market ORDER BY cart_sessions DESC, item_id))::INTEGER AS item_rank,
    item_id, cart_sessions, view_sessions
FROM counted
WHERE cart_sessions > 0
QUALIFY item_rank <= 10
