-- The cleaned hours with the gap between felt and measured temperature, and its class.
SELECT *, feels_like_temperature - temperature AS gap, if(gap BETWEEN -20 AND 40, 'low_diff', 'high_diff') AS gap_class
FROM {clean_hourly_series}
