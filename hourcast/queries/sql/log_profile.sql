SELECT city_id, station_id, user_type, weekday, hr, count(*) AS n, avg(lg_users) AS lg_mean,
    stddev_samp(lg_users) AS lg_std, min(lg_users) AS lg_min, max(lg_users) AS lg_max
FROM {log_counts} GROUP BY ALL
