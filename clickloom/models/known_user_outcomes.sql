SELECT
    user_pseudo_id,
    max(date) FILTER (date < '2026-01-01') AS last_date,
    bool_or(event_name = 'purchase' AND date BETWEEN '2026-01-01' AND '2026-01-28') AS bought
FROM hits
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
HAVING last_date IS NOT NULL
