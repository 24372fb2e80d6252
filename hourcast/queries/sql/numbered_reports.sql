-- The valid reports with their position in the series, repeats included.
SELECT *, row_number() OVER (
    PARTITION BY city_id, station_id
    ORDER BY ts, weather NULLS FIRST, temperature NULLS FIRST, feels_like_temperature NULLS FIRST,
        relative_humidity NULLS FIRST, windspeed NULLS FIRST, psi NULLS FIRST,
        guest_users NULLS FIRST, registered_users NULLS FIRST
) AS raw_pos
FROM {valid_reports}
