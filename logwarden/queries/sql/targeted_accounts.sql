SELECT account, count(*) AS failures, count(*) FILTER (invalid_account) AS invalid_failures,
    count(DISTINCT client) AS client_count, count(DISTINCT host) AS host_count,
    count(DISTINCT client) FILTER (got_in) AS clients_got_in
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM successful_logins s
        WHERE s.account = f.account AND s.client = f.client AND s.event_time > f.event_time
    ) AS got_in
    FROM failed_logins f
)
GROUP BY account
