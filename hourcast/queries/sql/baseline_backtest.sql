WITH folded AS (
    SELECT *, isodow(ts) AS weekday, hour(ts) AS hr
    FROM {stationary_targets} JOIN {fold_blocks} USING (city_id, station_id) WHERE split = 'train'
), usual AS (
    SELECT city_id, station_id, fold, weekday, hr, avg(diff_lg_gs_user) AS usual_gs, avg(diff_lg_reg_user) AS usual_reg
    FROM folded WHERE pos > 24 AND pos < val_first_pos GROUP BY ALL
), hours AS (
    SELECT *, pos >= val_first_pos + 24 AS is_scored
    FROM folded LEFT JOIN usual USING (city_id, station_id, fold, weekday, hr)
    WHERE pos BETWEEN val_first_pos AND val_last_pos
), pairs AS (
    SELECT city_id, fold, model, unnest(['guest_users', 'registered_users']) AS user_type,
        unnest([guest_users, registered_users]) AS actual, unnest([pred_gs_user, pred_reg_user]) AS forecast
    FROM {baseline_counts}
)
FROM {scores}
