SELECT * EXCLUDE (weekday, hr, n)
FROM {log_counts} JOIN {log_profile} USING (city_id, station_id, user_type, weekday, hr)
