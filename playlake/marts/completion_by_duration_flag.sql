WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), tracks AS (
    SELECT * FROM dim_track
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
)
SELECT CASE WHEN duration_sec < 150 THEN 'low' WHEN duration_sec < 300 THEN 'medium' ELSE 'high' END AS durationFlag,
       coalesce(nullif(upper(replace(trim(device_type, ' '), 'ß', 'SS')), ''), 'UNKNOWN') AS device_type,
       count(*) AS plays, count(*) FILTER (listen_duration >= duration_sec) AS full_plays,
       count(*) FILTER (listen_duration < 30) AS skips,
       avg(least(listen_duration / duration_sec, 1)) AS mean_completion
FROM plays JOIN tracks USING (track_id)
WHERE listen_duration >= 0 AND duration_sec > 0
GROUP BY 1, 2
