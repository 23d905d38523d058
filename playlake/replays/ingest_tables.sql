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
), runs AS (
    SELECT unnest(['dim_user', 'dim_track', 'dim_date', 'dim_artist', 'fact_stream']) AS table_name, load_no
    FROM (SELECT DISTINCT load_no FROM arrivals)
)
SELECT r.table_name, r.load_no,
       count(*) FILTER (m.load_no = r.load_no AND m.moment > coalesce(m.mark, '-infinity')) AS rows_landed,
       max(m.moment) AS mark
FROM runs r LEFT JOIN marked m ON m.table_name = r.table_name AND m.load_no <= r.load_no
GROUP BY r.table_name, r.load_no
