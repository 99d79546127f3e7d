SELECT item_category, list(duration_seconds ORDER BY duration_seconds) AS seconds
FROM item_durations
WHERE duration_seconds >= 0
GROUP BY item_category
