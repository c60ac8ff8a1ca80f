-- The time of every SSH and Linux line that begins with a readable stamp, parsed or not.
SELECT log_source, line_id, try_cast(
    printf('%04d-%02d-%02d %s',
        year(received_at)
            + CASE WHEN month_no - month(received_at) > 6 THEN -1
                   WHEN month(received_at) - month_no > 6 THEN 1 ELSE 0 END,
        month_no, s.day::INTEGER, s.time) AS TIMESTAMP) AS event_time
FROM (
    SELECT *, list_position(
        ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
        s.month) AS month_no
    FROM (
        SELECT *, regexp_extract(
            line, '^(\w{3})[\s\v]+(\d{1,2})[\s\v]+((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)[\s\v]',
            ['month', 'day', 'time']) AS s
        FROM landed_lines
        WHERE log_source <> 'HDFS'
    )
)
WHERE month_no IS NOT NULL
