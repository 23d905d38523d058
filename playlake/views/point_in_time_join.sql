WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), user_versions AS (
    SELECT * FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY change_id DESC) = 1
), track_versions AS (
    SELECT * FROM dim_track
    WHERE track_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, updated_at ORDER BY load_no DESC) = 1
)
SELECT p.stream_id, p.stream_timestamp, p.user_id, p.track_id,
       u.updated_at AS user_valid_from, u.tier, u.country, t.updated_at AS track_valid_from, t.duration_sec
FROM plays p
ASOF LEFT JOIN user_versions u ON p.user_id = u.user_id AND p.stream_timestamp >= u.updated_at
ASOF LEFT JOIN track_versions t ON p.track_id = t.track_id AND p.stream_timestamp >= t.updated_at
