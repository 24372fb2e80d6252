-- The repair of a relation named reports, per series and split. reported_at holds when each value was
-- reported, and was_null whether it had to be carried.
WITH collapsed AS (
    SELECT DISTINCT city_id, station_id, split, ts,
        weather, temperature, feels_like_temperature, relative_humidity, windspeed, psi,
        if(guest_users < 0, 0, guest_users) AS guest_users,
        if(registered_users < 0, 0, registered_users) AS registered_users,
        true AS is_reported
    FROM reports
), spine AS (
    SELECT city_id, station_id, split, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM collapsed GROUP BY city_id, station_id, split
), thin_dates AS (
    SELECT city_id, station_id, split, ts::DATE AS rental_date FROM collapsed GROUP BY ALL HAVING count(*) < 22
), gridded AS (
    SELECT *, ts::DATE AS rental_date FROM spine LEFT JOIN collapsed USING (city_id, station_id, split, ts)
), ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY city_id, station_id, split
        ORDER BY ts, weather NULLS FIRST, temperature NULLS FIRST, feels_like_temperature NULLS FIRST,
            relative_humidity NULLS FIRST, windspeed NULLS FIRST, psi NULLS FIRST,
            guest_users NULLS FIRST, registered_users NULLS FIRST
    ) AS place
    FROM gridded ANTI JOIN thin_dates USING (city_id, station_id, split, rental_date)
), filled AS (
    SELECT city_id, station_id, split, place, ts, is_reported IS NULL AS is_filled,
        last_value(COLUMNS('^(weather|.*temperature|.*humidity|windspeed|psi|.*_users)$') IGNORE NULLS)
            OVER so_far AS "\1",
        max(if(COLUMNS('^(weather|.*temperature|.*humidity|windspeed|psi|.*_users)$') IS NULL, NULL, ts))
            OVER so_far AS "\1_reported_at",
        COLUMNS('^(weather|.*temperature|.*humidity|windspeed|psi|.*_users)$') IS NULL AS "\1_was_null"
    FROM ordered
    WINDOW so_far AS (PARTITION BY city_id, station_id, split ORDER BY place ROWS UNBOUNDED PRECEDING)
)
SELECT * EXCLUDE (place) REPLACE ({repaired_label} AS weather),
    row_number() OVER (PARTITION BY city_id, station_id, split ORDER BY place) AS pos
FROM filled
WHERE COLUMNS(*) IS NOT NULL
