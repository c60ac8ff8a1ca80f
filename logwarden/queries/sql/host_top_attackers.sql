SELECT host, source_ip, events AS suspicious_events, source_rank,
    ((20000 * events + host_events) // nullif(2 * host_events, 0)) / 100 AS share_pct
FROM (
    SELECT *, (sum(events) OVER (PARTITION BY host))::BIGINT AS host_events,
        (row_number() OVER (PARTITION BY host ORDER BY events DESC, source_ip))::INTEGER AS source_rank
    FROM (SELECT host, source_ip, count(*) AS events FROM attack_events GROUP BY ALL)
)
WHERE source_rank <= 10
