SELECT city_id, station_id, ts::DATE AS rental_date, sum(copies)::BIGINT AS raw_rows, count(*) AS distinct_rows,
    count(DISTINCT ts) AS n_hours, count(*) < 22 AS is_sparse
FROM {dedupe_rows} GROUP BY ALL
