-- The points (x, y) of every line of demand on a weather measure.
WITH scoped AS (SELECT *, unnest([{daypart}, 'all']) AS daypart FROM {cleaned_counts})
FROM (
    SELECT city_id, user_type, daypart, users::DOUBLE AS y,
        unnest(['temperature', 'feels_like_temperature', 'relative_humidity', 'windspeed', 'psi', 'windspeed_windy'])
            AS measure,
        unnest([temperature, feels_like_temperature, relative_humidity, windspeed, psi, windspeed]) AS x
    FROM scoped
)
WHERE measure != 'windspeed_windy' OR x > 0
