SELECT
    table_suffix,
    count(*) AS events,
    count(DISTINCT user_pseudo_id) AS users,
    coalesce(sum(len(event_params)), 0)::BIGINT AS param_entries,
    coalesce(sum(len(items)), 0)::BIGINT AS item_entries,
    count(*) - count(items) AS null_item_lists,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp
FROM web_events
WHERE table_suffix BETWEEN '20250101' AND '20260131'
GROUP BY table_suffix
