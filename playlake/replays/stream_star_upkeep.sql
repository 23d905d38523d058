WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), users AS (
    SELECT * FROM dim_user
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
), tracks AS (
    SELECT * FROM dim_track
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
)
SELECT p.stream_id, p.user_id, p.track_id, p.listen_duration, u.user_name, u.tier, t.track_name,
       u.user_id IS NOT NULL AND t.track_id IS NOT NULL AS is_resolved
FROM plays p
LEFT JOIN users u ON p.user_id = u.user_id
LEFT JOIN tracks t ON p.track_id = t.track_id
