WITH weekly AS (
    SELECT days_ago < 7 AS is_recent, count(*) AS total, count(*) FILTER (is_suspicious) AS suspicious
    FROM staged_syslog JOIN recent_syslog USING (log_source, line_id)
    WHERE days_ago < 14 AND source_ip IS NOT NULL
    GROUP BY is_recent, source_ip, log_source, attack_type
), bands AS (
    SELECT feature, count(*) FILTER (NOT is_recent) AS earlier, count(*) FILTER (is_recent) AS recent
    FROM (
        SELECT is_recent, unnest(['total_events', 'suspicious_events', 'suspicion_rate']) AS feature,
            unnest([length(bin(total)), length(ltrim(bin(suspicious), '0')),
                (20000 * suspicious + total) // (2000 * total)]) AS band
        FROM weekly
    )
    GROUP BY feature, band
)
SELECT feature, sum(earlier)::BIGINT AS earlier_groups, sum(recent)::BIGINT AS recent_groups,
    CASE WHEN earlier_groups > 0 AND recent_groups > 0 THEN sum((q - p) * ln(q / p)) END
        AS stability_index,
    stability_index > 0.2 AS has_drifted
FROM (
    SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY feature) AS p,
        (recent + 0.5) / sum(recent + 0.5) OVER (PARTITION BY feature) AS q
    FROM bands
)
GROUP BY feature
