-- The level of each categorical variable on every cleaned row of either split.
SELECT city_id, station_id, split, pos, unnest([1, 2, 3, 4, 5]) AS variable_no,
    unnest(['hr', 'weather', 'day', 'month', 'daypart']) AS variable,
    unnest([hour(ts)::TEXT, weather, (isodow(ts) - 1)::TEXT, month(ts)::TEXT, {daypart}]) AS level
FROM {clean_split_series}
