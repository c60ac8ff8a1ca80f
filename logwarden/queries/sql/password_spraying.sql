SELECT client, event_time::DATE AS event_date, count(*) FILTER (NOT succeeded) AS failures,
    count(DISTINCT account) FILTER (NOT succeeded) AS account_count,
    count(DISTINCT host) FILTER (NOT succeeded) AS host_count,
    count(*) FILTER (succeeded) AS successes
FROM login_attempts
GROUP BY 1, 2
HAVING account_count > 5 AND failures <= 2 * account_count
