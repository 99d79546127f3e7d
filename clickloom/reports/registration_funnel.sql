WITH marked AS (
    SELECT
        date, user_pseudo_id, purchase_revenue::DECIMAL(28, 9) AS amount,
        bool_or(form_step = 'pageview') OVER user_day AS started,
        bool_or(form_step IN ('registration complete', 'registration_complete')) OVER user_day AS registered,
        max(purchase_revenue) OVER user_day > 0 AS bought
    FROM hits
    WHERE table_suffix BETWEEN '20251120' AND '20260131' AND user_pseudo_id IS NOT NULL
        AND event_name IN ('registration_step', 'purchase')
    WINDOW user_day AS (PARTITION BY date, user_pseudo_id)
)
SELECT
    date AS event_date,
    count(DISTINCT user_pseudo_id) FILTER (started) AS users_started,
    round(coalesce(sum(amount) FILTER (started), 0), 2)::DOUBLE AS revenue_pool_starters,
    count(DISTINCT user_pseudo_id) FILTER (registered) AS users_registered,
    count(DISTINCT user_pseudo_id) FILTER (registered AND bought) AS users_converted_same_day,
    round(coalesce(sum(amount) FILTER (registered), 0), 2)::DOUBLE AS revenue_from_registrations
FROM marked
GROUP BY date
