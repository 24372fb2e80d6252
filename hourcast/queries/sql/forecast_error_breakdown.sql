WITH test_weather AS (SELECT city_id, station_id, pos, weather FROM {clean_split_series} WHERE split = 'test')
SELECT model, (isodow(ts) - 1)::INT AS weekday, {daypart} AS daypart, weather, count(*) AS n_scored,
    avg(target) AS mean_actual, avg(pred_target - target) AS bias, sqrt(avg(pow(pred_target - target, 2))) AS rmse
FROM {baseline_forecast} JOIN test_weather USING (city_id, station_id, pos) WHERE pos > 24 GROUP BY ALL
