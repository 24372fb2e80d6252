WITH reports AS (SELECT *, '' AS split FROM {stream_latest_hours})
SELECT city_id, station_id, ts, weather, temperature, feels_like_temperature, relative_humidity,
    windspeed, psi, guest_users, registered_users, is_filled
FROM {cleaned_reports}
