WITH events AS (
    SELECT 'web_events' AS table_name, date, user_pseudo_id, session_id FROM hits
    UNION ALL
    SELECT
        'late_events', strptime(event_date, '%Y%m%d')::DATE, user_pseudo_id,
        user_pseudo_id || list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value
    FROM late_events
),
judged AS (
    SELECT
        *,
        user_pseudo_id IS NOT NULL AND max(date) OVER (PARTITION BY user_pseudo_id) < DATE '2025-08-05'
            AS removed
    FROM events
),
sessions AS (SELECT session_id, bool_and(removed) AS expired FROM judged GROUP BY session_id),
fates AS (
    SELECT table_name, date, removed FROM judged
    UNION ALL
    SELECT 'item_interactions', date, expired FROM item_interactions LEFT JOIN sessions USING (session_id)
    UNION ALL
    SELECT 'item_durations', date, expired FROM item_durations LEFT JOIN sessions USING (session_id)
)
SELECT table_name, date, count(*) FILTER (removed) AS removed_rows, count(*) - removed_rows AS kept_rows
FROM fates GROUP BY table_name, date
