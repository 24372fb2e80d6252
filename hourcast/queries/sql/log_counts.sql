-- The cleaned hours, once per user type, with their slot and log demand.
SELECT city_id, station_id, user_type, pos, ts, (isodow(ts) - 1)::INT AS weekday, hour(ts)::INT AS hr,
    ln(users::DOUBLE + 0.1) AS lg_users
FROM {cleaned_counts}
