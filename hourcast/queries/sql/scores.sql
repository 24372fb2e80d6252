-- The scores of a relation named pairs, per combination of its columns other than actual and forecast.
WITH errors AS (
    SELECT * EXCLUDE (actual, forecast), count(forecast) AS n_scored, avg(pow(forecast - actual, 2)) AS mse,
        var_pop(actual) FILTER (forecast IS NOT NULL) AS variance, sum(actual)::DOUBLE / count(*) AS mean
    FROM pairs GROUP BY ALL
)
SELECT * EXCLUDE (mse, variance, mean),
    round_even((1 - mse / nullif(variance, 0)) * 1000, 0) / 1000 AS r2,
    round_even(sqrt(mse) * 100, 0) / 100 AS rmse,
    round_even(mean * 100, 0) / 100 AS y_mean,
    round_even(sqrt(mse) / nullif(mean, 0) * 100, 0) / 100 AS rmse_to_y_mean
FROM errors
