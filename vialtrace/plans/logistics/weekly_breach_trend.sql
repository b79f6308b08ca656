-- uses: shipment_verdicts
WITH judged AS (
    SELECT carrier, date_trunc('week', make_timestamp(epoch_us(actual_arrival)))::DATE AS week_start, is_breach
    FROM shipment_verdicts
    WHERE is_current AND is_breach IS NOT NULL
), weeks AS (
    SELECT carrier,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM judged
    GROUP BY carrier
), counts AS (
    SELECT carrier, week_start, count(is_breach) AS shipments, count(*) FILTER (is_breach) AS breaches
    FROM weeks LEFT JOIN judged USING (carrier, week_start)
    GROUP BY carrier, week_start
)
SELECT *, breaches / nullif(shipments, 0) AS breach_rate,
       sum(breaches) OVER recent / nullif(sum(shipments) OVER recent, 0) AS trailing_rate
FROM counts
WINDOW recent AS (PARTITION BY carrier ORDER BY week_start RANGE INTERVAL 21 DAY PRECEDING)
