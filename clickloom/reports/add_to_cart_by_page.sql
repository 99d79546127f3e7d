WITH located AS (
    SELECT
        date, market_id, event_name, session_id,
        lower(regexp_replace(
            COLUMNS(['hostname', 'page_location']), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ))
    FROM hits
    WHERE table_suffix BETWEEN '20250805' AND '20260131' AND ga_session_id IS NOT NULL
)
SELECT
    date,
    market_id,
    hostname,
    (
        SELECT if(count(*) > 0, count(DISTINCT session_id), NULL)
        FROM located AS seen
        WHERE seen.event_name IN ('page_view', 'view_item') AND seen.date = added.date
            AND seen.hostname = added.hostname AND seen.page_location = added.page_location
    ) AS sessions_on_page,
    count(DISTINCT session_id) AS sessions_with_add_to_cart,
    page_location
FROM located AS added
WHERE event_name = 'add_to_cart'
GROUP BY date, market_id, hostname, page_location
