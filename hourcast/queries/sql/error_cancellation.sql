WITH errors AS (
    SELECT city_id, model, pred_gs_user - guest_users AS g, pred_reg_user - registered_users AS r
    FROM {baseline_forecast} WHERE pos > 24
)
SELECT city_id, model, count(*) AS n_scored, sqrt(avg(pow(g, 2))) AS rmse_guest, sqrt(avg(pow(r, 2))) AS rmse_registered,
    sqrt(avg(pow(g + r, 2))) AS rmse_target, if(min(g) < max(g) AND min(r) < max(r), corr(g, r), NULL) AS error_corr,
    count(*) FILTER (g > 0 AND r < 0 OR g < 0 AND r > 0) / count(*) AS opposite_share
FROM errors GROUP BY ALL
