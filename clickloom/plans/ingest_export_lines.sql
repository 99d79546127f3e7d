WITH parsed AS (
    SELECT
        line_id,
        try_cast(line_text AS JSON) AS doc,
        try_strptime(regexp_extract(doc ->> 'event_date', '^\d{8}$'), '%Y%m%d')::DATE AS event_date,
        try_cast(regexp_extract(doc ->> 'event_timestamp', '^-?\d+$') AS BIGINT) AS event_timestamp,
        if(
            json_type(doc, '$.event_name') IN ('OBJECT', 'ARRAY'), NULL, nullif(doc ->> 'event_name', '')
        ) AS event_name,
        json_extract(doc, '$.event_params[*]') AS params,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN event_date IS NULL THEN 'bad_date'
            WHEN event_timestamp IS NULL THEN 'bad_timestamp'
            WHEN event_name IS NULL THEN 'no_name'
            ELSE 'ok'
        END AS status
    FROM export_lines
)
SELECT
    line_id, status, event_date, event_timestamp, event_name,
    doc ->> 'user_pseudo_id' AS user_pseudo_id,
    try_cast(
        [p ->> '$.value.int_value' FOR p IN params IF (p ->> 'key') = 'ga_session_id'][1]
        AS BIGINT
    ) AS ga_session_id,
    coalesce(json_array_length(doc, '$.items'), 0)::BIGINT AS item_count,
    try_cast(doc ->> '$.ecommerce.purchase_revenue' AS DOUBLE) AS purchase_revenue
FROM parsed
WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM parsed WHERE status <> 'ok'
