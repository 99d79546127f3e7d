SELECT
    upper(regexp_replace(market_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS market,
    date,
    count(DISTINCT session_pair) AS sessions
FROM hits
WHERE session_pair IS NOT NULL AND market <> ''
GROUP BY ALL
