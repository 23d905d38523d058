WITH records AS (
    SELECT DISTINCT * FROM fact_stream WHERE stream_timestamp IS NOT NULL
)
SELECT n.stream_id, n.load_no,
       CASE WHEN o.stream_id IS NULL THEN 'insert'
            WHEN n.stream_timestamp < o.stream_timestamp THEN 'stale'
            WHEN (n.user_id, n.track_id, n.date_key, n.listen_duration, n.device_type, n.stream_timestamp)
                 IS NOT DISTINCT FROM
                 (o.user_id, o.track_id, o.date_key, o.listen_duration, o.device_type, o.stream_timestamp)
            THEN 'unchanged'
            ELSE 'update' END AS change_type,
       o.listen_duration AS old_duration,
       CASE WHEN change_type = 'stale' THEN o.listen_duration ELSE n.listen_duration END AS new_duration
FROM records n LEFT JOIN records o ON o.stream_id = n.stream_id AND o.load_no < n.load_no
QUALIFY row_number() OVER (PARTITION BY n.stream_id, n.load_no ORDER BY o.stream_timestamp DESC, o.load_no DESC) = 1
