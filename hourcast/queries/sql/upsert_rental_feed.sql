WITH history AS {valid_reports}, winners AS (
    SELECT * EXCLUDE (sent_at) FROM {valid_messages}
    QUALIFY row_number() OVER (PARTITION BY city_id, station_id, ts ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT *, 'history' AS origin FROM history ANTI JOIN winners USING (city_id, station_id, ts)
UNION ALL BY NAME
SELECT *, 'updated' AS origin FROM winners SEMI JOIN history USING (city_id, station_id, ts)
UNION ALL BY NAME
SELECT *, 'inserted' AS origin FROM winners ANTI JOIN history USING (city_id, station_id, ts)
