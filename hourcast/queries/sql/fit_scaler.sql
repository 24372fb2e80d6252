WITH readings AS (
    SELECT DISTINCT city_id, station_id, temperature, feels_like_temperature, relative_humidity, windspeed, psi,
        guest_users::DOUBLE AS guest_users, registered_users::DOUBLE AS registered_users
    FROM {chronological_split} WHERE split = 'train'
)
SELECT city_id, station_id, column_name, count(x) AS n, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM readings UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (city_id, station_id))))
GROUP BY ALL
