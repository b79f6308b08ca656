-- uses: shipment_verdicts, silver_dosing_events
SELECT shipment_id, delivery.trial_id, destination_site, severity, count(event_id) AS exposed_doses,
       min(actual_date) AS first_dose_date, max(actual_date) AS last_dose_date
FROM (SELECT *, make_timestamp(epoch_us(actual_arrival))::DATE AS arrival_date
      FROM shipment_verdicts WHERE is_current AND is_breach) AS delivery
LEFT JOIN silver_dosing_events AS dose
    ON dose.trial_id = delivery.trial_id AND site_id = destination_site
    AND actual_date BETWEEN arrival_date AND arrival_date + 14
GROUP BY ALL
