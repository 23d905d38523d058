WITH uses AS (
    SELECT 'dim_user' AS dimension_name, user_id AS key_value, load_no FROM fact_stream
    UNION ALL SELECT 'dim_track', track_id, load_no FROM fact_stream
    UNION ALL SELECT 'dim_date', date_key, load_no FROM fact_stream
    UNION ALL SELECT 'dim_artist', artist_id, load_no FROM dim_track
), arrivals AS (
    SELECT 'dim_user' AS table_name, user_id AS key_value, updated_at AS moment, load_no FROM dim_user
    UNION ALL SELECT 'dim_track', track_id, updated_at, load_no FROM dim_track
    UNION ALL SELECT 'dim_date', date_key, CAST(date AS TIMESTAMPTZ), load_no FROM dim_date
    UNION ALL SELECT 'dim_artist', artist_id, updated_at, load_no FROM dim_artist
), arrived AS (
    SELECT table_name AS dimension_name, key_value, min(load_no) AS arrived_load_no FROM arrivals GROUP BY 1, 2
)
SELECT dimension_name, key_value, CASE WHEN arrived_load_no IS NULL THEN 'missing' ELSE 'late' END AS status,
       arrived_load_no, min(load_no) AS first_used_load_no, count(*) AS orphan_rows
FROM uses LEFT JOIN arrived USING (dimension_name, key_value)
WHERE key_value IS NOT NULL AND (arrived_load_no IS NULL OR arrived_load_no > load_no)
GROUP BY dimension_name, key_value, arrived_load_no
