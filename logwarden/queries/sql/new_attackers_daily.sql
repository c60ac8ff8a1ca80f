SELECT event_date, active_sources, known_sources - earlier AS new_sources,
    active_sources - new_sources AS returning_sources, known_sources
FROM (
    SELECT event_date, count(DISTINCT source_ip) AS active_sources,
        (SELECT count(DISTINCT source_ip) FROM attack_events e WHERE e.event_date < d.event_date)
            AS earlier,
        (SELECT count(DISTINCT source_ip) FROM attack_events e WHERE e.event_date <= d.event_date)
            AS known_sources
    FROM attack_events d
    WHERE event_date IS NOT NULL
    GROUP BY event_date
)
