WITH matches AS (
    SELECT city_id, station_id, split, pos,
        coalesce(string_agg(indicator, '|' ORDER BY variable_no) FILTER (status = 'kept'), '') AS indicators
    FROM {row_levels} JOIN {indicator_vocabulary} USING (variable, level) GROUP BY ALL
), measures AS (
    SELECT *, isodow(ts) - 1 AS weekday, hour(ts) AS hr, {daypart} AS daypart,
        relative_humidity AS by_humd, temperature AS by_temp, (isodow(ts) >= 6)::INT AS by_weekend
    FROM {scaled_measures}
)
SELECT city_id, station_id, split, pos, ts,
    coalesce(COLUMNS('(.*_(?:mean|median|std|min|max|25th|75th))$'), 0) AS "\1",
    temperature, feels_like_temperature, relative_humidity, windspeed, psi,
    measures.gs_user_lag, measures.reg_user_lag, wind, indicators,
    if(daypart = 'eve', COLUMNS('by_(.*)'), 0) AS "daypart_eve_\1",
    if(daypart = 'morn', COLUMNS('by_(.*)'), 0) AS "daypart_morn_\1",
    if(daypart = 'night', COLUMNS('by_(.*)'), 0) AS "daypart_night_\1",
    if(daypart = 'postmid', COLUMNS('by_(.*)'), 0) AS "daypart_postmid_\1",
    guest_users, registered_users, target, lg_reg_user, lg_gs_user, diff_lg_reg_user, diff_lg_gs_user
FROM measures
JOIN matches USING (city_id, station_id, split, pos)
JOIN {stationary_targets} USING (city_id, station_id, split, pos, ts)
LEFT JOIN {scaled_profile} USING (city_id, station_id, weekday, hr)
