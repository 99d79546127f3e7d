SELECT
    days_late,
    count(*) AS deliveries,
    sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_delivered
FROM (
    SELECT date_diff(
        'day', strptime(event_date, '%Y%m%d'), make_timestamp(epoch_us(delivered_at)) - INTERVAL 5 HOUR
    )::INTEGER AS days_late
    FROM late_events
)
GROUP BY days_late
