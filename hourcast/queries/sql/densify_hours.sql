WITH distinct_rows AS {dedupe_rows}, spine AS (
    SELECT city_id, station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM distinct_rows GROUP BY city_id, station_id
)
SELECT * EXCLUDE (copies), ts::DATE AS rental_date, hour(ts)::INT AS hr, copies IS NULL AS is_gap
FROM spine LEFT JOIN distinct_rows USING (city_id, station_id, ts)
