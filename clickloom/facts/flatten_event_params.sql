SELECT
    date, event_timestamp, event_name, user_pseudo_id, ga_session_id, session_id,
    market_id, priority_region, page_location, page_title, error_ids[1] AS error_id,
    registration_step, event_value, hostname, ecommerce.transaction_id, purchase_revenue
FROM hits
