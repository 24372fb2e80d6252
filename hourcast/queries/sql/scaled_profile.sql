SELECT city_id, station_id, weekday, hr,
    coalesce(CASE WHEN stddev_pop(COLUMNS('(guest.*|register.*)')) OVER series >= 1e-9 THEN
        (COLUMNS('(guest.*|register.*)') - avg(COLUMNS('(guest.*|register.*)')) OVER series)
        / stddev_pop(COLUMNS('(guest.*|register.*)')) OVER series
    END, 0) AS "\1"
FROM {seasonal_profile} WINDOW series AS (PARTITION BY city_id, station_id)
