WITH RECURSIVE paths AS (
    SELECT line_id, 0 AS hops, line_id AS origin_line_id FROM logins_after_failures
    UNION
    SELECT b.line_id, hops + 1, origin_line_id
    FROM paths
    JOIN successful_logins a USING (line_id)
    JOIN successful_logins b
        ON b.client = a.sender_ip AND b.account = a.account
        AND date_diff('second', a.event_time, b.event_time) BETWEEN 1 AND 3600
)
SELECT line_id, event_time, host, account, client, hops, origin_line_id
FROM paths JOIN successful_logins USING (line_id)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY hops, origin_line_id) = 1
