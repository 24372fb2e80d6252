SELECT city_id, user_type, (isodow(ts) - 1)::INT AS weekday, hour(ts)::INT AS hr, count(*) AS n, avg(users) AS mean,
    stddev_samp(users) AS std, min(users) AS min_users, max(users) AS max_users
FROM {stream_latest_hours} UNPIVOT (users FOR user_type IN (guest_users, registered_users))
GROUP BY ALL
