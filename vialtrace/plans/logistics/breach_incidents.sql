-- uses: shipment_verdicts
WITH RECURSIVE breaches AS (
    SELECT * FROM shipment_verdicts WHERE is_current AND is_breach
), links AS (
    SELECT one.shipment_id AS here, other.shipment_id AS there
    FROM breaches AS one
    JOIN breaches AS other ON one.breach_start <= other.breach_end AND other.breach_start <= one.breach_end
    WHERE one.carrier = other.carrier OR one.origin_site = other.origin_site
), reachable(origin, here) AS (
    SELECT shipment_id, shipment_id FROM breaches
    UNION
    SELECT origin, there FROM reachable JOIN links USING (here)
)
SELECT origin AS shipment_id, min(here) AS incident_id, count(*) AS incident_size,
       min(breach_start) AS incident_start, max(breach_end) AS incident_end
FROM reachable JOIN breaches ON breaches.shipment_id = here
GROUP BY origin
