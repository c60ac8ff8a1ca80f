-- The parsed and classified SSH and Linux lines. RE2's \s lacks the vertical tab.
SELECT
    log_source, line_id, sender_ip, received_at, raw_line,
    f.stamp AS timestamp_raw, f.host AS hostname, f.process, try_cast(f.pid AS BIGINT) AS pid,
    f.message,
    CASE WHEN regexp_matches(text, 'error|failed|failure|invalid|break-in') THEN 'WARNING'
         WHEN regexp_matches(text, 'accepted|opened|session') THEN 'INFO'
         ELSE 'DEBUG' END AS log_level,
    regexp_matches(
        text,
        'failed password|invalid user|break-in|authentication failure|check pass|illegal user'
    ) AS is_suspicious,
    nullif(regexp_extract(f.message, '\d{1,3}(\.\d{1,3}){3}'), '') AS source_ip,
    coalesce(list_filter(
        CASE log_source
        WHEN 'SSH' THEN [
            ['invalid user', 'INVALID_USER'], ['failed password', 'FAILED_PASSWORD'],
            ['break-in attempt', 'BREAK_IN'], ['authentication failure', 'AUTH_FAILURE'],
            ['accepted password', 'ACCEPTED']]
        ELSE [
            ['authentication failure', 'AUTH_FAILURE'], ['check pass', 'CHECK_PASS'],
            ['user unknown', 'UNKNOWN_USER'], ['sudo', 'SUDO_EVENT']]
        END, lambda phrase: contains(text, phrase[1]))[1][2], 'OTHER') AS attack_type,
    coalesce(string_split(f.stamp, ' ')[3], '') AS time_of_day
FROM (
    SELECT *, lower(f.message) AS text
    FROM (
        SELECT *, CASE log_source
            WHEN 'SSH' THEN regexp_extract(
                line,
                '^(\w{3}[\s\v]+\d+[\s\v]+[\d:]+)[\s\v]+([^\s\v]+)[\s\v]+([^\s\v]+)\[(\d+)\]:[\s\v]+(.+)$',
                ['stamp', 'host', 'process', 'pid', 'message'])
            ELSE regexp_extract(
                line,
                '^(\w{3}[\s\v]+\d+[\s\v]+[\d:]+)[\s\v]+([^\s\v]+)[\s\v]+(.+)\[(\d+)\]:[\s\v]+(.+)$',
                ['stamp', 'host', 'process', 'pid', 'message'])
            END AS f
        FROM landed_lines
        WHERE log_source <> 'HDFS'
    )
    WHERE f.stamp <> ''
)
