-- The distinct feed messages that name a real hour.
WITH raw AS (FROM rental_feed)
SELECT DISTINCT * EXCLUDE (verdict) FROM {judged_rows} WHERE verdict = 'valid'
