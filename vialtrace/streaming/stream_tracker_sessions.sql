-- uses: timely_messages
WITH gaps AS (
    SELECT *, epoch_us(measured_at) - lag(epoch_us(measured_at)) OVER shipment AS gap
    FROM timely_messages
    WINDOW shipment AS (PARTITION BY shipment_id ORDER BY measured_at)
)
SELECT shipment_id, min(measured_at) AS session_start, max(measured_at) AS session_end, count(*) AS messages,
       max(received_at) AS last_received_at
FROM (SELECT *, count(*) FILTER (gap > 3600000000) OVER (PARTITION BY shipment_id ORDER BY measured_at) AS island
      FROM gaps)
GROUP BY shipment_id, island
