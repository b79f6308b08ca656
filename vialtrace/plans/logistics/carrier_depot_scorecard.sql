-- uses: shipment_verdicts
SELECT carrier, origin_site, count(*) AS shipments, count(is_breach) AS judged,
       count(*) FILTER (is_breach) AS breaches, count(*) FILTER (severity = 'critical') AS critical_breaches,
       breaches / nullif(judged, 0) AS breach_rate, count(*) FILTER (delay_hours > 0) / count(*) AS late_rate,
       quantile_cont(delay_hours, 0.5) AS median_delay_hours,
       quantile_cont(delay_hours, 0.95) AS p95_delay_hours
FROM shipment_verdicts
WHERE is_current
GROUP BY CUBE (carrier, origin_site)
HAVING count(*) > 0
