-- The rows of the history that name a real hour.
WITH raw AS (FROM rental_hours)
SELECT * EXCLUDE (verdict) FROM {judged_rows} WHERE verdict = 'valid'
