SELECT city_id, station_id, fold, val_first_pos, val_last_pos,
    max(ts) FILTER (pos = val_first_pos) AS val_first_ts,
    max(ts) FILTER (pos = val_last_pos) AS val_last_ts,
    count(*) FILTER (pos > 24 AND pos < val_first_pos) AS n_fit,
    count(*) FILTER (pos BETWEEN val_first_pos + 24 AND val_last_pos) AS n_scored
FROM {fold_blocks} JOIN {clean_split_series} USING (city_id, station_id)
WHERE split = 'train' GROUP BY ALL
