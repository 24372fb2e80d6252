WITH active AS (
    SELECT event_type, date_trunc('hour', ts) AS hour_ts, count(DISTINCT user_id) AS users
    FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL
), spine AS (
    SELECT event_type, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM active GROUP BY event_type
)
SELECT event_type, hour_ts, coalesce(users, 0) AS active_users, users IS NULL AS is_gap,
    lag(active_users, 24) OVER (PARTITION BY event_type ORDER BY hour_ts) AS users_lag,
    ln(active_users::DOUBLE + 0.1) - ln(users_lag::DOUBLE + 0.1) AS diff_lg_users
FROM spine LEFT JOIN active USING (event_type, hour_ts)
