-- uses: silver_shipments
WITH RECURSIVE trimming(carrier, origin_site, total, passes, kept) AS (
    SELECT carrier, origin_site, count(*), 0,
           list((epoch_us(actual_arrival) - epoch_us(ship_timestamp)) / 3600000000)
    FROM silver_shipments
    GROUP BY carrier, origin_site
    UNION ALL
    SELECT carrier, origin_site, total, passes + 1, remaining
    FROM (SELECT *, [transit FOR transit IN kept IF abs(transit - centre) <= 3 * spread + 1e-10] AS remaining
          FROM (SELECT *, list_avg(kept) AS centre, list_stddev_pop(kept) AS spread FROM trimming))
    WHERE len(remaining) < len(kept)
)
SELECT carrier, origin_site, total AS shipments, total - len(kept) AS outliers, passes AS rounds,
       list_avg(kept) AS mean_hours, list_stddev_pop(kept) AS stddev_hours,
       mean_hours + 3 * stddev_hours AS upper_limit_hours
FROM trimming
QUALIFY passes = max(passes) OVER (PARTITION BY carrier, origin_site)
