WITH versions AS (
    SELECT *, count(table_suffix) OVER one_event > 0 AS was_stored
    FROM (FROM web_events WHERE table_suffix = event_date UNION ALL BY NAME FROM late_events)
    WINDOW one_event AS (PARTITION BY event_date, event_timestamp, event_name, user_pseudo_id)
    QUALIFY rank() OVER (one_event ORDER BY delivered_at DESC NULLS LAST, delivery_id DESC) = 1
)
SELECT
    strptime(event_date, '%Y%m%d')::DATE AS event_date,
    list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
    count(*) AS events,
    count(delivery_id) FILTER (NOT was_stored) AS inserted_events,
    count(delivery_id) FILTER (was_stored) AS replacing_events,
    coalesce(sum(ecommerce.purchase_revenue) FILTER (event_name = 'purchase'), 0) AS revenue
FROM versions
GROUP BY 1, 2
