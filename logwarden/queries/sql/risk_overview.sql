SELECT coalesce(log_source, 'ALL') AS log_source, coalesce(attack_type, 'ALL') AS attack_type,
    coalesce(risk_level, 'ALL') AS risk_level, group_count, source_count,
    total AS total_events, suspicious AS suspicious_events,
    ((20000 * suspicious + total) // nullif(2 * total, 0)) / 100 AS suspicion_rate
FROM (
    SELECT log_source, attack_type, risk_level, count(*) AS group_count,
        count(DISTINCT source_ip) AS source_count, sum(total_events)::BIGINT AS total,
        sum(suspicious_events)::BIGINT AS suspicious
    FROM anomaly_candidates
    GROUP BY CUBE (log_source, attack_type, risk_level)
)
WHERE group_count > 0
