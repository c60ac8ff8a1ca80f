SELECT line_id, event_time, host, sender_ip, lower(f.outcome) = 'accepted' AS succeeded,
    lower(f.method) AS auth_method, coalesce(f.invalid, '') <> '' AS invalid_account, f.account, f.client
FROM (
    SELECT *, regexp_extract(
        message, '(?i)^(failed|accepted) ([^\s\v]+) for (invalid user )?(.*) from ([^\s\v]+) port \d+',
        ['outcome', 'method', 'invalid', 'account', 'client']) AS f
    FROM syslog_events
    WHERE log_source = 'SSH' AND event_time IS NOT NULL
)
WHERE f.outcome <> ''
