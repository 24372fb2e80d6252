WITH targets AS (SELECT *, isodow(ts) AS weekday, hour(ts) AS hr FROM {stationary_targets}), usual AS (
    SELECT city_id, station_id, weekday, hr, avg(diff_lg_gs_user) AS usual_gs, avg(diff_lg_reg_user) AS usual_reg
    FROM targets WHERE split = 'train' GROUP BY ALL
), hours AS (
    SELECT *, pos > 24 AS is_scored
    FROM targets LEFT JOIN usual USING (city_id, station_id, weekday, hr) WHERE split = 'test'
)
SELECT city_id, station_id, model, pos, ts, guest_users, registered_users, target, COLUMNS('^pred_')
FROM {baseline_counts}
