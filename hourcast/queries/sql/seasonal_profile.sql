WITH counts AS (
    SELECT city_id, station_id, (isodow(ts) - 1)::INT AS weekday, hour(ts)::INT AS hr,
        if(guest_users < 0, 0, guest_users)::DOUBLE AS guest,
        if(registered_users < 0, 0, registered_users)::DOUBLE AS register
    FROM {chronological_split} WHERE split = 'train'
)
SELECT city_id, station_id, weekday, hr, count(*) AS n_rows,
    avg(COLUMNS('(guest|register)')) AS "\1_mean",
    quantile_cont(COLUMNS('(guest|register)'), 0.5) AS "\1_median",
    stddev_samp(COLUMNS('(guest|register)')) AS "\1_std",
    min(COLUMNS('(guest|register)')) AS "\1_min",
    max(COLUMNS('(guest|register)')) AS "\1_max",
    quantile_cont(COLUMNS('(guest|register)'), 0.25) AS "\1_25th",
    quantile_cont(COLUMNS('(guest|register)'), 0.75) AS "\1_75th"
FROM counts GROUP BY ALL
