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
), judged AS (
    SELECT *, count(*) FILTER (moment > coalesce(mark, '-infinity')) OVER (PARTITION BY table_name, key_value) = 0 AS lost
    FROM marked
)
SELECT table_name, load_no, mark, count(*) AS source_rows, count(*) FILTER (moment IS NULL) AS null_time,
       count(*) FILTER (moment = mark) AS on_mark, count(*) FILTER (moment < mark) AS below_mark,
       min(moment) FILTER (moment <= mark) AS earliest_missed, count(DISTINCT key_value) FILTER (lost) AS lost_keys
FROM judged GROUP BY table_name, load_no, mark
