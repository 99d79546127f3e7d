SELECT DISTINCT month, unnest(segments[2:]) AS segment, user_pseudo_id
FROM hits
WHERE user_pseudo_id IS NOT NULL
