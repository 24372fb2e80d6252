WITH reports AS (SELECT *, '' AS split FROM {valid_reports}), cells AS (
    SELECT city_id, station_id, ts,
        unnest(['weather', 'temperature', 'feels_like_temperature', 'relative_humidity', 'windspeed', 'psi',
            'guest_users', 'registered_users']) AS column_name,
        unnest([*COLUMNS('_was_null$')]) AS was_null,
        unnest([*COLUMNS('_reported_at$')]) AS reported_at
    FROM {cleaned_reports}
)
SELECT city_id, station_id, column_name, count(*) AS n_rows, count(*) FILTER (was_null) AS n_filled,
    max(date_diff('hour', reported_at, ts)) FILTER (was_null) AS max_carry_hours
FROM cells GROUP BY ALL
