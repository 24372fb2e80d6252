SELECT city_id, station_id, ts, count(*) AS versions,
    concat_ws(',',
        if(count(DISTINCT [weather]) > 1, 'weather', NULL),
        if(count(DISTINCT [temperature]) > 1, 'temperature', NULL),
        if(count(DISTINCT [feels_like_temperature]) > 1, 'feels_like_temperature', NULL),
        if(count(DISTINCT [relative_humidity]) > 1, 'relative_humidity', NULL),
        if(count(DISTINCT [windspeed]) > 1, 'windspeed', NULL),
        if(count(DISTINCT [psi]) > 1, 'psi', NULL),
        if(count(DISTINCT [guest_users]) > 1, 'guest_users', NULL),
        if(count(DISTINCT [registered_users]) > 1, 'registered_users', NULL)
    ) AS differing,
    max(guest_users) - min(guest_users) AS guest_spread,
    max(registered_users) - min(registered_users) AS registered_spread
FROM {dedupe_rows} GROUP BY ALL HAVING count(*) > 1
