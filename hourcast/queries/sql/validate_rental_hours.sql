WITH raw AS (FROM rental_hours)
SELECT city_id, station_id, verdict, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM {judged_rows} GROUP BY ALL
