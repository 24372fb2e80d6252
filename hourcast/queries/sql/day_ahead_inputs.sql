WITH cleaned AS (
    SELECT *, count(*) OVER series AS n, max(ts) OVER series AS origin
    FROM {clean_hourly_series} WINDOW series AS (PARTITION BY city_id, station_id)
), steps AS (
    SELECT city_id, station_id, (pos - n + 24)::INT AS step, origin, origin + to_hours(pos - n + 24) AS target_ts,
        guest_users AS gs_user_lag, registered_users AS reg_user_lag
    FROM cleaned WHERE n >= 24 AND pos > n - 24
), newest AS (
    SELECT city_id, station_id, step, forecast_id, {repaired_label} AS weather,
        if(isfinite(COLUMNS('(.*temperature|.*humidity|windspeed|psi)')),
            COLUMNS('(.*temperature|.*humidity|windspeed|psi)'), NULL) AS "\1"
    FROM steps JOIN weather_forecasts USING (city_id, station_id, target_ts)
    WHERE issued_at <= origin
    QUALIFY row_number() OVER (PARTITION BY city_id, station_id, step ORDER BY issued_at DESC, forecast_id DESC) = 1
), with_origin AS (
    FROM steps LEFT JOIN newest USING (city_id, station_id, step)
    UNION ALL BY NAME
    SELECT city_id, station_id, 0 AS step, weather, temperature, feels_like_temperature, relative_humidity, windspeed, psi
    FROM cleaned WHERE pos = n
)
SELECT city_id, station_id, step, target_ts AS ts, forecast_id,
    last_value(COLUMNS('(weather|.*temperature|.*humidity|windspeed|psi)') IGNORE NULLS)
        OVER (PARTITION BY city_id, station_id ORDER BY step) AS "\1",
    gs_user_lag, reg_user_lag
FROM with_origin QUALIFY step > 0
