WITH sessions AS (
    SELECT min(date) AS date, list({name: event_name, time: event_timestamp}) AS did
    FROM hits
    WHERE session_pair IS NOT NULL
    GROUP BY session_pair
),
viewed AS (SELECT *, list_min([e.time FOR e IN did IF e.name = 'view_item']) AS t1 FROM sessions),
added AS (SELECT *, list_min([e.time FOR e IN did IF e.name = 'add_to_cart' AND e.time > t1]) AS t2 FROM viewed),
opened AS (SELECT *, list_min([e.time FOR e IN did IF e.name = 'view_cart' AND e.time > t2]) AS t3 FROM added),
began AS (SELECT *, list_min([e.time FOR e IN did IF e.name = 'begin_checkout' AND e.time > t3]) AS t4 FROM opened),
bought AS (SELECT *, list_min([e.time FOR e IN did IF e.name = 'purchase' AND e.time > t4]) AS t5 FROM began)
SELECT
    date,
    count(*) AS sessions,
    count(t1) AS reached_view_item,
    count(t2) AS reached_add_to_cart,
    count(t3) AS reached_view_cart,
    count(t4) AS reached_begin_checkout,
    count(t5) AS reached_purchase
FROM bought
GROUP BY date
