SELECT client, max(recent) AS peak_failures,
    first(event_time ORDER BY recent DESC, event_time) AS peak_at, count(*) AS total_failures
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY client ORDER BY event_time
        RANGE BETWEEN INTERVAL 599 SECOND PRECEDING AND CURRENT ROW) AS recent
    FROM failed_logins
)
GROUP BY client
HAVING max(recent) > 20
