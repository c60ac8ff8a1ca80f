-- The parsed HDFS lines, without labels.
SELECT
    line_id, sender_ip, received_at,
    f.date_raw, f.time_raw, f.thread, f.log_level, f.component, f.message,
    nullif(regexp_extract(f.message, 'blk_-?\d+'), '') AS block_id,
    nullif(regexp_extract(f.message, '/(\d{1,3}(\.\d{1,3}){3})', 1), '') AS source_ip
FROM (
    SELECT *, regexp_extract(
        line,
        '^(\d{6})[\s\v](\d{6})[\s\v](\d+)[\s\v](\w+)[\s\v]([\w.$]+):[\s\v](.+)$',
        ['date_raw', 'time_raw', 'thread', 'log_level', 'component', 'message']) AS f
    FROM landed_lines
    WHERE log_source = 'HDFS'
)
WHERE f.date_raw <> ''
