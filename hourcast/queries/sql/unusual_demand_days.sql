WITH hours AS (
    SELECT * FROM {clean_hourly_series}
    QUALIFY pos = max(pos) OVER (PARTITION BY city_id, station_id, ts)
), days AS (
    SELECT city_id, station_id, ts::DATE AS rental_date, user_type, sum(users) AS total
    FROM hours UNPIVOT (users FOR user_type IN (guest_users, registered_users))
    GROUP BY ALL HAVING count(*) = 24 AND NOT bool_and(is_filled)
), compared AS (
    SELECT own.*, median(near.total::DOUBLE) AS usual
    FROM days AS own JOIN days AS near USING (city_id, station_id, user_type)
    WHERE abs(own.rental_date - near.rental_date) IN (7, 14, 21, 28)
    GROUP BY ALL HAVING count(*) >= 2
), cities AS (
    SELECT city_id, rental_date, user_type, count(*) AS n_stations, sum(total)::BIGINT AS users,
        sum(usual) AS usual_users, ln((sum(total) + 0.1::DOUBLE) / (sum(usual) + 0.1)) AS lift
    FROM compared GROUP BY ALL
), boxes AS (
    SELECT city_id, user_type, quantile_cont(lift, 0.25) AS q1, quantile_cont(lift, 0.75) AS q3 FROM cities GROUP BY ALL
)
SELECT cities.*, lift < q1 - 1.5 * (q3 - q1) - 1e-9 OR lift > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_unusual
FROM cities JOIN boxes USING (city_id, user_type)
