SELECT
    month,
    hostname,
    CASE 'www.shop.example.com'
        WHEN hostname THEN 'kept'
        WHEN lower(regexp_replace(hostname, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) THEN 'near_miss'
        ELSE 'dropped'
    END AS verdict,
    count(*) AS events,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT order_id) AS transactions,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS event_share
FROM hits
GROUP BY month, hostname
