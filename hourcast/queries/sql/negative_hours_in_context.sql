WITH counts AS (
    SELECT city_id, station_id, ts, unnest(['guest_users', 'registered_users']) AS user_type,
        unnest([min(guest_users), min(registered_users)]) AS users
    FROM {valid_reports} GROUP BY city_id, station_id, ts
)
SELECT *,
    if(lag(ts) OVER in_time = ts - INTERVAL 1 HOUR, lag(users) OVER in_time, NULL) AS users_before,
    if(lead(ts) OVER in_time = ts + INTERVAL 1 HOUR, lead(users) OVER in_time, NULL) AS users_after
FROM counts
WINDOW in_time AS (PARTITION BY city_id, station_id, user_type ORDER BY ts)
QUALIFY users < 0
