WITH cohorts AS (
    SELECT
        user_pseudo_id,
        date_trunc('week', min(date))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM hits
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
)
SELECT
    cohort_week,
    ((date - cohort_week) // 7)::INTEGER AS week_number,
    cohort_users,
    count(DISTINCT user_pseudo_id) AS returning_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS buying_users,
    returning_users / cohort_users AS retention
FROM hits JOIN cohorts USING (user_pseudo_id)
GROUP BY 1, 2, 3
