SELECT shipment_id, count(*) AS messages, (sum(deliveries) - count(*))::BIGINT AS extra_copies,
       count(*) FILTER (temp_c IS NULL OR isnan(temp_c) OR abs(temp_c) > 50) AS faulty,
       count(*) FILTER (delay IS NULL) AS untimed, count(*) FILTER (delay < 0) AS from_the_future,
       count(*) FILTER (delay > 1440) AS too_late, min(delay) AS least_delay_minutes
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(measured_at)) / 60000000 AS delay, count(*) AS deliveries
    FROM tracker_readings
    WHERE shipment_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY shipment_id
