WITH changes AS (
    FROM session_views
    WHERE section IS NOT NULL
    QUALIFY section IS DISTINCT FROM lag(section) OVER (PARTITION BY session_pair ORDER BY event_timestamp, path)
),
journeys AS (
    SELECT session_pair, string_agg(section, '>' ORDER BY event_timestamp, path) AS journey
    FROM changes
    GROUP BY session_pair
)
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, journey))::INTEGER AS journey_rank,
    journey,
    count(*) AS sessions,
    count(*) FILTER (session_pair IN (SELECT session_pair FROM hits WHERE event_name = 'purchase')) AS purchase_sessions
FROM journeys
GROUP BY journey
QUALIFY journey_rank <= 100
