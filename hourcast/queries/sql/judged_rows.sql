-- The rows of a relation named raw, with their hour and verdict, and nulls for non-finite measures.
WITH dated AS (
    SELECT *, CASE
        WHEN rental_date LIKE '0000%' THEN NULL
        WHEN regexp_full_match(rental_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rental_date, '%Y-%m-%d')
        WHEN regexp_full_match(rental_date, '[0-9]{8}') THEN try_strptime(rental_date, '%Y%m%d')
    END AS midnight
    FROM raw
)
SELECT * EXCLUDE (rental_date, hr, midnight) REPLACE (
        if(isfinite(temperature), temperature, NULL) AS temperature,
        if(isfinite(feels_like_temperature), feels_like_temperature, NULL) AS feels_like_temperature,
        if(isfinite(relative_humidity), relative_humidity, NULL) AS relative_humidity,
        if(isfinite(windspeed), windspeed, NULL) AS windspeed,
        if(isfinite(psi), psi, NULL) AS psi
    ),
    CASE WHEN hr BETWEEN 0 AND 23 THEN midnight + to_hours(hr) END AS ts,
    CASE
        WHEN rental_date IS NULL THEN 'missing_date'
        WHEN midnight IS NULL THEN 'bad_date'
        WHEN hr IS NULL THEN 'missing_hr'
        WHEN hr NOT BETWEEN 0 AND 23 THEN 'bad_hr'
        ELSE 'valid'
    END AS verdict
FROM dated
