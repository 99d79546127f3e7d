WITH visitors AS (
    SELECT
        date, user_pseudo_id, list(event_name) AS did, max(market_id) AS market,
        sum(if(event_name = 'purchase', event_value, 0)::DECIMAL(28, 9)) AS spent
    FROM hits
    WHERE table_suffix BETWEEN '20250301' AND '20260131'
    GROUP BY ALL
)
SELECT
    date AS event_date,
    coalesce(market, 'N/A') AS market_id,
    if('view_search_results' IN did, 'Did Site Search', 'Did Not Site Search') AS site_search_segment,
    count(user_pseudo_id) AS total_users,
    count(user_pseudo_id) FILTER (list_has_any(did, ['user_engagement', 'session_start'])) AS active_users,
    count(user_pseudo_id) FILTER (spent > 0) AS paying_users,
    sum(spent)::DOUBLE AS total_revenue,
    total_revenue / nullif(active_users, 0) AS arpu,
    total_revenue / nullif(paying_users, 0) AS arppu
FROM visitors
GROUP BY 1, 2, 3
