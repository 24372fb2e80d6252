SELECT city_id, station_id, split, pos, ts, guest_users, registered_users, guest_users + registered_users AS target,
    ln(registered_users::DOUBLE + 0.1) AS lg_reg_user,
    ln(guest_users::DOUBLE + 0.1) AS lg_gs_user,
    lg_reg_user - lag(lg_reg_user, 24) OVER side AS diff_lg_reg_user,
    lg_gs_user - lag(lg_gs_user, 24) OVER side AS diff_lg_gs_user,
    lag(guest_users, 24) OVER side AS gs_user_lag,
    lag(registered_users, 24) OVER side AS reg_user_lag,
    lag(ts, 24) OVER side AS lag_ts,
    pos <= 24 AS is_warmup
FROM {clean_split_series} WINDOW side AS (PARTITION BY city_id, station_id, split ORDER BY pos)
