SELECT source_ip, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS event_count, count(DISTINCT host) AS host_count,
    list_sort(list(DISTINCT attack_type)) AS attack_types
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY source_ip ORDER BY event_time) AS episode
    FROM (
        SELECT *, date_diff(
            'second', lag(event_time) OVER (PARTITION BY source_ip ORDER BY event_time), event_time
        ) AS pause
        FROM attack_events
        WHERE event_time IS NOT NULL
    )
)
GROUP BY source_ip, episode
