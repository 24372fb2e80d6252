-- Raw demand as clipped counts and as logs.
WITH counts AS (SELECT city_id, user_type, if(users < 0, 0, users)::DOUBLE AS users FROM {raw_counts})
SELECT city_id, user_type, 'count' AS form, users AS v FROM counts WHERE users IS NOT NULL
UNION ALL
SELECT city_id, user_type, 'log', coalesce(ln(users + 0.1), 0) FROM counts
