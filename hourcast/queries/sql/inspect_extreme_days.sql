WITH chosen AS (
    SELECT city_id, station_id, unnest(['fullest', 'thinnest']) AS kind,
        unnest([
            first(rental_date ORDER BY raw_rows DESC, rental_date),
            first(rental_date ORDER BY distinct_rows, rental_date)
        ]) AS rental_date
    FROM {daily_row_counts} GROUP BY city_id, station_id
)
SELECT * EXCLUDE (rental_date, raw_pos),
    row_number() OVER (PARTITION BY city_id, station_id, kind ORDER BY raw_pos) AS pos
FROM (SELECT *, ts::DATE AS rental_date FROM {numbered_reports}) JOIN chosen USING (city_id, station_id, rental_date)
