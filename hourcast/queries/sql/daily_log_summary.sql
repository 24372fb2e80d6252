SELECT city_id, station_id, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM {daily_demand} UNPIVOT INCLUDE NULLS (x FOR column_name IN (lg_gs_user, lg_reg_user))
GROUP BY ALL
