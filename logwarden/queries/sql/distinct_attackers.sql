-- The exact numbers that the daily sketches estimate.
SELECT log_source, event_date, count(*) AS suspicious_events,
    count(DISTINCT source_ip) AS day_sources,
    (SELECT count(DISTINCT source_ip) FROM attack_events w
     WHERE w.log_source = d.log_source AND d.event_date - w.event_date BETWEEN 0 AND 6) AS week_sources
FROM attack_events d
WHERE event_date IS NOT NULL
GROUP BY log_source, event_date
