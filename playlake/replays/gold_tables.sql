WITH arrivals AS (
    SELECT 'dim_user' AS table_name, user_id AS key_value, updated_at AS moment, load_no FROM dim_user
    UNION ALL SELECT 'dim_track', track_id, updated_at, load_no FROM dim_track
    UNION ALL SELECT 'dim_date', date_key, CAST(date AS TIMESTAMPTZ), load_no FROM dim_date
    UNION ALL SELECT 'fact_stream', stream_id, stream_timestamp, load_no FROM fact_stream
), judged AS (
    SELECT *, key_value IS NOT NULL AND moment IS NOT NULL AS accepted FROM arrivals
), runs AS (
    SELECT unnest(['dim_user', 'dim_track', 'dim_date', 'fact_stream']) AS table_name, load_no
    FROM (SELECT DISTINCT load_no FROM arrivals)
)
SELECT r.table_name, r.load_no,
       count(*) FILTER (j.load_no = r.load_no) AS rows_read,
       count(*) FILTER (j.load_no = r.load_no AND NOT accepted) AS rows_rejected,
       count(DISTINCT (key_value, CASE WHEN r.table_name <> 'fact_stream' THEN moment END)) FILTER (accepted) AS gold_rows,
       count(DISTINCT key_value) FILTER (accepted) AS current_rows
FROM runs r LEFT JOIN judged j ON j.table_name = r.table_name AND j.load_no <= r.load_no
GROUP BY r.table_name, r.load_no
