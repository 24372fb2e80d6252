-- An expression: the repaired form of a column named weather.
CASE
    WHEN contains('CLOUDY', upper(weather)) THEN 'CLOUDY'
    WHEN contains('CLEAR', upper(weather)) THEN 'CLEAR'
    WHEN contains('LIGHT SNOW/RAIN', upper(weather)) OR contains('HEAVY SNOW/RAIN', upper(weather)) THEN 'RAIN'
    ELSE upper(weather)
END
