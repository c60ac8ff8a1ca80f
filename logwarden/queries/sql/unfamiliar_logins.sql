SELECT s.line_id, s.event_time, s.host, s.account, s.client, count(*) AS earlier_logins,
    count(DISTINCT e.client) AS earlier_clients,
    first(e.client ORDER BY e.event_time DESC, e.line_id DESC) AS previous_client
FROM successful_logins s
JOIN successful_logins e
    ON e.account = s.account AND (e.event_time, e.line_id) < (s.event_time, s.line_id)
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) > 5 AND NOT bool_or(e.client = s.client)
