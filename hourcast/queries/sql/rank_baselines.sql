WITH means AS (
    SELECT city_id, user_type, model, avg(r2) AS r2, avg(rmse) AS rmse, avg(y_mean) AS y_mean,
        avg(rmse_to_y_mean) AS rmse_to_y_mean
    FROM {baseline_backtest} GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY city_id, user_type ORDER BY round(r2, 8) DESC NULLS LAST, model))::INT AS model_rank,
    model_rank = 1 AS is_best
FROM means
