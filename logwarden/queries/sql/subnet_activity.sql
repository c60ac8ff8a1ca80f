SELECT printf('%d.%d.%d.0/24', octets[1], octets[2], octets[3]) AS subnet,
    count(*) AS source_count, count(*) FILTER (suspicious > 0) AS attacker_count,
    sum(total)::BIGINT AS total_events, sum(suspicious)::BIGINT AS suspicious_events,
    CASE WHEN sum(total) > 100 THEN 'CRITICAL' WHEN sum(total) > 20 THEN 'HIGH'
         WHEN sum(total) > 5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    first(source_ip ORDER BY suspicious DESC, source_ip) FILTER (suspicious > 0) AS top_source
FROM (
    SELECT source_ip, string_split(source_ip, '.')::INTEGER[] AS octets,
        sum(total_events) AS total, sum(suspicious_events) AS suspicious
    FROM anomaly_candidates
    GROUP BY source_ip
)
WHERE list_max(octets) <= 255
GROUP BY 1
