WITH arrivals AS (
    SELECT 'dim_user' AS table_name, user_id AS key_value, updated_at AS moment, load_no FROM dim_user
    UNION ALL SELECT 'dim_track', track_id, updated_at, load_no FROM dim_track
    UNION ALL SELECT 'dim_date', date_key, CAST(date AS TIMESTAMPTZ), load_no FROM dim_date
    UNION ALL SELECT 'dim_artist', artist_id, updated_at, load_no FROM dim_artist
    UNION ALL SELECT 'fact_stream', stream_id, stream_timestamp, load_no FROM fact_stream
), marks AS (
    SELECT table_name, load_no, max(max(moment)) OVER (
        PARTITION BY table_name ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM arrivals GROUP BY table_name, load_no
), marked AS (
    SELECT * FROM arrivals JOIN marks USING (table_name, load_no)
), written AS (
    SELECT table_name, min(load_no) AS load_no FROM marked
    WHERE moment IS NULL OR moment > greatest(date_trunc('millisecond', mark) - INTERVAL 1 HOUR, to_timestamp(0))
    GROUP BY table_name, key_value
), counted AS (
    SELECT table_name, load_no, count(*) AS rows_written FROM written GROUP BY ALL
)
SELECT table_name, load_no, true AS has_recipe, count(*) AS rows_read, coalesce(max(rows_written), 0) AS rows_written
FROM arrivals LEFT JOIN counted USING (table_name, load_no) GROUP BY table_name, load_no
UNION ALL SELECT 'app_sessions', load_no, false, count(*), count(*) FROM app_sessions GROUP BY load_no
UNION ALL SELECT 'playlist_tracks', load_no, false, count(*), count(*) FROM playlist_tracks GROUP BY load_no
