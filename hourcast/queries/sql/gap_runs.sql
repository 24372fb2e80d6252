WITH runs AS (
    SELECT city_id, station_id, ts + INTERVAL 1 HOUR AS gap_start,
        lead(ts) OVER (PARTITION BY city_id, station_id ORDER BY ts) - INTERVAL 1 HOUR AS gap_end
    FROM (SELECT DISTINCT city_id, station_id, ts FROM {valid_reports})
), absent_per_date AS (
    SELECT * EXCLUDE (ts), ts::DATE AS rental_date, count(*) AS absent
    FROM (SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 HOUR)) AS ts FROM runs) GROUP BY ALL
)
SELECT city_id, station_id, gap_start, gap_end, sum(absent)::BIGINT AS n_hours,
    count(*) FILTER (absent = 24) AS whole_days
FROM absent_per_date GROUP BY ALL
