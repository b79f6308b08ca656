-- uses: tracker_cold_chain, shipment_verdicts
SELECT shipment_id, carrier,
       CASE WHEN NOT tracker.is_breach THEN 'log_only' WHEN NOT logger.is_breach THEN 'tracker_only'
            ELSE 'both' END AS seen_by,
       logger.severity AS log_severity, tracker.severity AS tracker_severity,
       (epoch_us(actual_arrival) - epoch_us(tracker.breach_start)) / 3600000000 AS hours_before_arrival
FROM tracker_cold_chain AS tracker JOIN shipment_verdicts AS logger USING (shipment_id)
WHERE is_current AND (tracker.is_breach OR logger.is_breach)
