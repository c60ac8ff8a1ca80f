SELECT s.line_id, s.event_time, s.host, s.account, s.client, count(*) AS prior_failures,
    count(*) FILTER (f.account = s.account) AS same_account_failures,
    min(f.event_time) AS first_failure_at
FROM successful_logins s
JOIN failed_logins f
    ON f.client = s.client AND date_diff('second', f.event_time, s.event_time) BETWEEN 1 AND 3600
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) > 5
