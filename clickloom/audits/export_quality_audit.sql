SELECT
    table_suffix,
    count(*) AS events,
    count(*) - count(DISTINCT (
        event_date, event_timestamp, event_name, user_pseudo_id, user_id,
        event_params, device, ecommerce, items
    )) AS repeated_rows,
    count(*) - count(user_pseudo_id) AS missing_user,
    count(*) - count(ga_session_id) AS missing_session,
    count(*) - count(market_id) AS missing_market,
    count(*) - count(page_location) AS missing_location,
    count(*) FILTER (len(list_distinct(keys)) < len(keys)) AS doubled_key_events,
    count(*) FILTER (event_name = 'purchase' AND order_id IS NULL) AS invalid_purchases,
    count(*) FILTER ((make_timestamp(event_timestamp) - INTERVAL 5 HOUR)::DATE <> date) AS misdated_events
FROM (SELECT *, [p.key FOR p IN event_params IF p.key IS NOT NULL] AS keys FROM hits)
GROUP BY table_suffix
