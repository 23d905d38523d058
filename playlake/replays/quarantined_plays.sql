SELECT *, concat_ws(',',
    CASE WHEN user_id IS NULL THEN 'has_user' END,
    CASE WHEN track_id IS NULL THEN 'has_track' END,
    CASE WHEN stream_timestamp IS NULL THEN 'has_time' END,
    CASE WHEN listen_duration IS NULL OR listen_duration NOT BETWEEN 0 AND 7200 THEN 'sane_duration' END
) AS failed_rules
FROM fact_stream
WHERE failed_rules <> ''
