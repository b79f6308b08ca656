-- uses: shipment_verdicts
SELECT trial_id, (row_number() OVER worst_first)::INTEGER AS queue_position, shipment_id, carrier,
       destination_site, severity, breach_duration_minutes, max_excursion_c
FROM shipment_verdicts
WHERE is_current AND is_breach
WINDOW worst_first AS (
    PARTITION BY trial_id
    ORDER BY list_position(['critical', 'high', 'medium'], severity), breach_duration_minutes DESC,
             max_excursion_c DESC, shipment_id
)
QUALIFY queue_position <= 5
