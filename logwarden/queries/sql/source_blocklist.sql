SELECT *, if(failed_logins > 20 AND logins = 0 AND NOT is_own_machine, 'BLOCK', 'INVESTIGATE') AS action
FROM (
    SELECT peer AS source_ip, count(*) FILTER (is_suspicious) AS suspicious_events,
        max(received_at) FILTER (is_suspicious) AS last_attack_at,
        count(client) FILTER (message ILIKE 'failed %') AS failed_logins,
        count(client) FILTER (message ILIKE 'accepted %') AS logins,
        EXISTS (SELECT 1 FROM recent_syslog r WHERE r.sender_ip = peer AND r.days_ago < 7)
            AS is_own_machine
    FROM (
        SELECT is_suspicious, received_at, message, if(log_source = 'SSH', lower(message), '') AS said,
            nullif(regexp_extract(said, '^(?:failed|accepted) \S+ for .* from (\S+) port \d', 1), '')
                AS client,
            nullif(regexp_extract(said, '^(?:invalid|illegal) user .* from (\S+)( port \d+)?$', 1), '')
                AS stranger,
            coalesce(client, stranger, source_ip) AS peer
        FROM staged_syslog JOIN recent_syslog USING (log_source, line_id)
        WHERE days_ago < 7
    )
    WHERE regexp_full_match(peer || '.', '((25[0-5]|2[0-4]\d|1?\d?\d)\.){4}')
        OR regexp_full_match(peer, '([0-9a-f]{0,4}:){2,7}[0-9a-f.]{0,15}')
    GROUP BY peer
)
WHERE suspicious_events > 20
