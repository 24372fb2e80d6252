SELECT city_id, station_id, rental_date, hr, weather,
    if(isfinite(COLUMNS('(.*temperature|.*humidity|windspeed|psi)')),
        COLUMNS('(.*temperature|.*humidity|windspeed|psi)'), NULL) AS "\1",
    guest_users, registered_users
FROM rental_hours
