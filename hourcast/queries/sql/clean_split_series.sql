WITH reports AS {chronological_split}
SELECT city_id, station_id, split, pos, ts, weather, temperature, feels_like_temperature, relative_humidity,
    windspeed, psi, guest_users, registered_users, is_filled
FROM {cleaned_reports}
