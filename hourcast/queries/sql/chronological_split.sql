WITH numbered AS (
    SELECT *, round(0.8 * count(*) OVER (PARTITION BY city_id, station_id)) AS cut FROM {numbered_reports}
)
SELECT * EXCLUDE (cut), 'train' AS split FROM numbered WHERE raw_pos <= cut
UNION ALL
SELECT * EXCLUDE (cut), 'test' AS split FROM numbered WHERE raw_pos > cut - 24
