WITH hours AS (
    SELECT *, ts::DATE AS rental_date, count(*) OVER (PARTITION BY city_id, station_id, ts::DATE) AS station_hours
    FROM {stream_latest_hours}
)
SELECT city_id, rental_date, count(*) AS n_hours, count(DISTINCT station_id) AS n_stations,
    count(DISTINCT station_id) FILTER (station_hours < 22) AS sparse_stations,
    sum(coalesce(guest_users, 0))::BIGINT AS guest_users,
    sum(coalesce(registered_users, 0))::BIGINT AS registered_users,
    sum(coalesce(guest_users, 0) + coalesce(registered_users, 0))::BIGINT AS target
FROM hours GROUP BY ALL
