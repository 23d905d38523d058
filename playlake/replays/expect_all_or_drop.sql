SELECT * FROM fact_stream
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND stream_timestamp IS NOT NULL
  AND listen_duration BETWEEN 0 AND 7200
