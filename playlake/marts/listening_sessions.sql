WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), paused AS (
    SELECT *, epoch_us(stream_timestamp) - lag(epoch_us(stream_timestamp)) OVER in_order AS pause
    FROM plays WHERE user_id IS NOT NULL AND stream_timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY stream_timestamp, stream_id)
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800000000) OVER in_order AS session_no
    FROM paused
    WINDOW in_order AS (PARTITION BY user_id ORDER BY stream_timestamp, stream_id)
)
SELECT user_id, min(stream_timestamp) AS session_start, max(stream_timestamp) AS last_play_at,
       count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       CAST(sum(CASE WHEN listen_duration BETWEEN 0 AND 7200 THEN listen_duration ELSE 0 END) AS BIGINT) AS listen_seconds
FROM numbered GROUP BY user_id, session_no
