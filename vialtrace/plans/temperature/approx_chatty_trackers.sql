SELECT shipment_id, count(*) AS messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM tracker_readings
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
QUALIFY messages * 1000 >= total_messages
