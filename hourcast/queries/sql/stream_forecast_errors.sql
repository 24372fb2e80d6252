WITH totals AS (
    SELECT city_id, station_id, ts, guest_users + registered_users AS total FROM {stream_latest_hours}
    WHERE total IS NOT NULL
), day_before AS (
    SELECT city_id, station_id, ts + INTERVAL 24 HOUR AS ts, total AS earlier FROM totals
)
SELECT city_id, ts::DATE AS rental_date, count(*) AS n_scored, avg(total) AS mean_actual, avg(earlier - total) AS bias,
    sqrt(avg(pow(earlier - total, 2))) AS rmse
FROM totals JOIN day_before USING (city_id, station_id, ts) GROUP BY ALL
