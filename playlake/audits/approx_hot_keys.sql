WITH ids AS (
    SELECT 'user_id' AS column_name, user_id AS key_value FROM fact_stream
    UNION ALL SELECT 'track_id', track_id FROM fact_stream
)
SELECT column_name, key_value, count(*) AS estimated_rows
FROM ids WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
HAVING 200 * count(*) >= (SELECT count(*) FROM fact_stream)
