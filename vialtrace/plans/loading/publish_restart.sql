-- uses: publish_dosing_events
SELECT batch_date,
       count(*) FILTER (failure_reason IS NULL AND batch_date < (SELECT max(batch_date) FROM dosing_events))
           AS main_at_stop,
       count(*) FILTER (failure_reason IS NULL) AS published_count,
       count(failure_reason) AS quarantined_count,
       count(failure_reason) = 0 AS fast_forwarded
FROM publish_dosing_events
GROUP BY batch_date
