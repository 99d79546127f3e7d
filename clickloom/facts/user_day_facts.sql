SELECT
    date AS event_date,
    user_pseudo_id,
    coalesce(max(market_id), 'N/A') AS market_id,
    count(*) AS events,
    count(DISTINCT ga_session_id) AS sessions,
    coalesce(sum(purchase_revenue) FILTER (event_name = 'purchase'), 0) AS revenue,
    bool_or(event_name IN ('user_engagement', 'session_start')) AS is_active,
    bool_or(event_name = 'view_search_results') AS did_search,
    count(*) FILTER (form_step IN ('registration complete', 'registration_complete')) > 0 AS did_register
FROM hits
WHERE table_suffix = hits.event_date AND user_pseudo_id IS NOT NULL
GROUP BY date, user_pseudo_id
