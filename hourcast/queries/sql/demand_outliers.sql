WITH counts AS (SELECT *, hour(ts) AS hr FROM {cleaned_counts}), fences AS (
    SELECT city_id, user_type, hr, quantile_cont(users, 0.25) AS q1, quantile_cont(users, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM counts GROUP BY city_id, user_type, hr
)
SELECT city_id, station_id, pos, user_type, ts, users, if(users < low, 'low', 'high') AS side,
    if(users < low, low, high) AS fence, is_filled
FROM counts JOIN fences USING (city_id, user_type, hr) WHERE users NOT BETWEEN low AND high
