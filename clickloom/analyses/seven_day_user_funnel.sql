WITH steps AS (
    SELECT DISTINCT user_pseudo_id AS who, event_name AS step, event_timestamp AS t
    FROM hits
    WHERE user_pseudo_id IS NOT NULL
),
chains AS (
    SELECT a.who, [x FOR x IN [a.t, b.t, c.t, d.t] IF x - a.t <= 168 * 3600000000] AS times
    FROM (FROM steps WHERE step = 'view_item_list') AS a
    ASOF LEFT JOIN (FROM steps WHERE step = 'view_item') AS b ON a.who = b.who AND a.t < b.t
    ASOF LEFT JOIN (FROM steps WHERE step = 'add_to_cart') AS c ON b.who = c.who AND b.t < c.t
    ASOF LEFT JOIN (FROM steps WHERE step = 'purchase') AS d ON c.who = d.who AND c.t < d.t
)
SELECT DISTINCT ON (who)
    who AS user_pseudo_id,
    len(times)::INTEGER AS depth,
    times[1] AS start_timestamp,
    times[-1] AS end_timestamp
FROM chains
ORDER BY depth DESC, start_timestamp
