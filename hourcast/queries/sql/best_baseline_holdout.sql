WITH best AS (
    SELECT city_id, max(model) FILTER (user_type = 'guest_users') AS guest_model,
        max(model) FILTER (user_type = 'registered_users') AS registered_model
    FROM {rank_baselines} WHERE is_best GROUP BY city_id
), pairs AS (
    SELECT city_id, guest_model, registered_model, target AS actual,
        max(pred_gs_user) FILTER (model = guest_model) + max(pred_reg_user) FILTER (model = registered_model) AS forecast
    FROM {baseline_forecast} JOIN best USING (city_id)
    GROUP BY city_id, station_id, pos, guest_model, registered_model, target
)
FROM {scores}
