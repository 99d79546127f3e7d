SELECT
    user_pseudo_id,
    min(event_timestamp) FILTER (is_checkout_error) AS first_error_timestamp,
    max(event_timestamp) FILTER (is_checkout_error) AS last_error_timestamp,
    max(event_timestamp) FILTER (event_name = 'purchase') AS last_purchase_timestamp,
    (last_purchase_timestamp > first_error_timestamp) IS TRUE AS recovered,
    (last_purchase_timestamp > last_error_timestamp) IS NOT TRUE AS still_blocked
FROM hits
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
HAVING bool_or(is_checkout_error)
