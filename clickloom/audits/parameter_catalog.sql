WITH lists AS (
    SELECT *, row_number() OVER () AS list_number
    FROM (
        SELECT 'event' AS scope, event_name, date, event_params AS params FROM hits
        UNION ALL
        SELECT 'item', event_name, date, unnest([item.item_params FOR item IN items]) FROM hits
    )
),
entries AS (
    SELECT *, entry.value AS held, count(*) OVER (PARTITION BY list_number, entry.key) AS in_list
    FROM (SELECT *, unnest(params) AS entry FROM lists)
)
SELECT
    scope,
    event_name,
    entry.key AS param_key,
    count(*) AS entries,
    count(held.string_value) AS string_entries,
    count(held.int_value) AS int_entries,
    count(held.double_value) AS double_entries,
    count(*) FILTER (
        held.string_value IS NULL AND held.int_value IS NULL AND held.double_value IS NULL
    ) AS empty_entries,
    count(DISTINCT list_number) FILTER (in_list > 1) AS doubled_lists,
    min(date) AS first_date,
    max(date) AS last_date
FROM entries
GROUP BY ALL
