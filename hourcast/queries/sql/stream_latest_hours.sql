SELECT *, count(*) OVER same_hour AS versions
FROM {stream_feed_ingest}
WINDOW same_hour AS (PARTITION BY city_id, station_id, ts)
QUALIFY row_number() OVER (same_hour ORDER BY sent_at DESC, message_id DESC) = 1
