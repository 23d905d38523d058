SELECT 'dim_user' AS table_name, strftime(max(updated_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS cdc FROM dim_user
UNION ALL SELECT 'dim_track', strftime(max(updated_at), '%Y-%m-%dT%H:%M:%S.%fZ') FROM dim_track
UNION ALL SELECT 'dim_date', strftime(max(date), '%Y-%m-%d') FROM dim_date
UNION ALL SELECT 'dim_artist', strftime(max(updated_at), '%Y-%m-%dT%H:%M:%S.%fZ') FROM dim_artist
UNION ALL SELECT 'fact_stream', strftime(max(stream_timestamp), '%Y-%m-%dT%H:%M:%S.%fZ') FROM fact_stream
