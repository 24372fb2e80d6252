WITH inputs AS (
    SELECT city_id, station_id, split, pos, ts,
        unnest(['temperature', 'feels_like_temperature', 'relative_humidity', 'windspeed', 'psi',
            'guest_users', 'registered_users']) AS column_name,
        unnest([temperature, feels_like_temperature, relative_humidity, windspeed, psi,
            lag(guest_users, 24) OVER side, lag(registered_users, 24) OVER side]) AS x
    FROM {clean_split_series} WINDOW side AS (PARTITION BY city_id, station_id, split ORDER BY pos)
), scaled AS (
    SELECT *, CASE WHEN x IS NULL THEN NULL WHEN mean IS NULL THEN 0 ELSE (x - mean) / scale END AS z
    FROM inputs LEFT JOIN {fit_scaler} USING (city_id, station_id, column_name)
)
SELECT city_id, station_id, split, pos, ts,
    max(z) FILTER (column_name = 'temperature') AS temperature,
    max(z) FILTER (column_name = 'feels_like_temperature') AS feels_like_temperature,
    max(z) FILTER (column_name = 'relative_humidity') AS relative_humidity,
    max(z) FILTER (column_name = 'windspeed') AS windspeed,
    max(z) FILTER (column_name = 'psi') AS psi,
    max(z) FILTER (column_name = 'guest_users') AS gs_user_lag,
    max(z) FILTER (column_name = 'registered_users') AS reg_user_lag,
    (windspeed > 1e-9)::INT AS wind
FROM scaled GROUP BY city_id, station_id, split, pos, ts
