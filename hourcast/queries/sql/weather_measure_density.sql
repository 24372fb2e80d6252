WITH readings AS (
    SELECT city_id, gap_class, measure, v
    FROM {feels_like_gaps}
    UNPIVOT (v FOR measure IN (temperature, feels_like_temperature, relative_humidity, windspeed, gap))
), curves AS (
    SELECT city_id, gap_class, measure, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 3 * h AS lo,
        max(v) + 3 * h AS hi
    FROM readings GROUP BY city_id, gap_class, measure HAVING max(v) - min(v) > 1e-9
), points AS (
    SELECT *, lo + point * (hi - lo) / 99 AS x FROM (SELECT *, unnest(range(100))::INT AS point FROM curves)
)
SELECT city_id, gap_class, measure, point, x, h AS bandwidth,
    avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN readings USING (city_id, gap_class, measure) GROUP BY ALL
