SELECT city_id, station_id, pos, ts, ts::DATE AS rental_date, hour(ts)::INT AS hr, (isodow(ts) - 1)::INT AS weekday,
    month(ts)::INT AS month, {daypart} AS daypart, (isodow(ts) >= 6)::INT AS weekend
FROM {clean_hourly_series}
