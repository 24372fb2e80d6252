-- The positions that each fold of each series validates on.
WITH sizes AS (
    SELECT city_id, station_id, count(*) AS n, count(*) // 4 AS m, unnest([1, 2, 3]) AS fold
    FROM {clean_split_series} WHERE split = 'train' GROUP BY city_id, station_id
)
SELECT city_id, station_id, fold, n - (4 - fold) * m + 1 AS val_first_pos, n - (3 - fold) * m AS val_last_pos
FROM sizes WHERE m > 0
