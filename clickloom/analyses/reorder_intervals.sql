WITH gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY user_pseudo_id, item_id ORDER BY date) AS gap
    FROM (
        SELECT DISTINCT user_pseudo_id, item_id, date
        FROM hit_items
        WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND item_id IS NOT NULL
    )
)
SELECT
    item_id,
    count(DISTINCT user_pseudo_id) AS buyers,
    count(DISTINCT user_pseudo_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
    count(gap) AS reorders,
    avg(gap) AS mean_gap_days,
    median(gap::DOUBLE) AS median_gap_days
FROM gaps
GROUP BY item_id
