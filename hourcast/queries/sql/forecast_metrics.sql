WITH pairs AS (
    SELECT city_id, station_id, model, unnest(['guest_users', 'registered_users', 'target']) AS user_type,
        unnest([guest_users, registered_users, target]) AS actual,
        unnest([pred_gs_user, pred_reg_user, pred_target]) AS forecast
    FROM {baseline_forecast}
)
FROM {scores}
