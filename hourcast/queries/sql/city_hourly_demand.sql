WITH last_rows AS (
    FROM {clean_hourly_series} QUALIFY pos = max(pos) OVER (PARTITION BY city_id, station_id, ts)
)
SELECT city_id, ts, city_name, market, count(*) AS n_stations, count(*) FILTER (is_filled) AS n_filled,
    sum(guest_users)::BIGINT AS guest_users, sum(registered_users)::BIGINT AS registered_users,
    sum(guest_users + registered_users)::BIGINT AS target
FROM last_rows LEFT JOIN cities USING (city_id) GROUP BY ALL
