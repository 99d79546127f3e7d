WITH RECURSIVE links AS (
    SELECT DISTINCT user_pseudo_id AS browser, nullif(user_id, '') AS account
    FROM hits
    WHERE user_pseudo_id IS NOT NULL
),
reached(origin, browser) AS (
    SELECT browser, browser FROM links
    UNION
    SELECT origin, other.browser
    FROM reached
    JOIN links AS own USING (browser)
    JOIN links AS other ON other.account = own.account
)
SELECT
    origin AS user_pseudo_id,
    min(browser) AS customer_key,
    count(DISTINCT browser) AS browsers,
    count(DISTINCT account) AS accounts
FROM reached JOIN links USING (browser)
GROUP BY origin
