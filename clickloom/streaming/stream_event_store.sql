SELECT
    strptime(event_date, '%Y%m%d')::DATE AS event_date,
    event_name,
    count(*) AS events,
    count(DISTINCT user_pseudo_id) AS users,
    coalesce(sum(len(items)), 0)::BIGINT AS item_entries
FROM (SELECT DISTINCT * EXCLUDE (table_suffix) FROM web_events)
GROUP BY 1, 2
