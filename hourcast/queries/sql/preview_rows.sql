SELECT *, row_number() OVER (
    PARTITION BY city_id
    ORDER BY ts, station_id, weather NULLS FIRST, temperature NULLS FIRST, feels_like_temperature NULLS FIRST,
        relative_humidity NULLS FIRST, windspeed NULLS FIRST, psi NULLS FIRST,
        guest_users NULLS FIRST, registered_users NULLS FIRST
) AS pos
FROM {valid_reports} QUALIFY pos BETWEEN 46 AND 100
