-- An expression: the part of the day of a column named ts.
CASE
    WHEN hour(ts) = 0 OR hour(ts) >= 21 THEN 'night'
    WHEN hour(ts) <= 5 THEN 'postmid'
    WHEN hour(ts) <= 10 THEN 'morn'
    WHEN hour(ts) <= 15 THEN 'aftern'
    ELSE 'eve'
END
