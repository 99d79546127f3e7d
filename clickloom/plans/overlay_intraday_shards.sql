SELECT
    date AS event_date,
    if(has_final, 'daily', 'intraday') AS source,
    count(*) FILTER (is_final = has_final) AS kept_events,
    count(*) - kept_events AS superseded_events,
    count(DISTINCT user_pseudo_id) FILTER (is_final = has_final) AS users
FROM (
    SELECT *, table_suffix = event_date AS is_final, bool_or(is_final) OVER (PARTITION BY date) AS has_final
    FROM hits
)
GROUP BY date, has_final
