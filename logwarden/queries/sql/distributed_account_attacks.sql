SELECT host, account, event_date, count(*) AS client_count, sum(tries)::BIGINT AS failures,
    max(tries) AS max_client_failures, bool_or(got_in) AS breached
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM successful_logins s
        WHERE (s.host, s.account, s.client, s.event_time::DATE)
            = (f.host, f.account, f.client, f.event_date)
    ) AS got_in
    FROM (
        SELECT host, account, event_time::DATE AS event_date, client, count(*) AS tries
        FROM failed_logins
        GROUP BY ALL
    ) f
)
GROUP BY 1, 2, 3
HAVING count(*) > 5
