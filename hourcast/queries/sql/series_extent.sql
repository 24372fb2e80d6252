SELECT city_id, station_id, count(*) AS n_rows, count(DISTINCT ts::DATE) AS n_dates, count(DISTINCT ts) AS n_hours,
    min(ts) AS first_ts, max(ts) AS last_ts, date_diff('hour', min(ts), max(ts)) + 1 AS span_hours,
    max(temperature) AS max_temperature, max(psi) AS max_psi
FROM {valid_reports} GROUP BY ALL
