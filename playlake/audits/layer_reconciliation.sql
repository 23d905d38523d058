WITH bronze AS (
    SELECT * FROM fact_stream arrived
    WHERE stream_timestamp > coalesce(
        (SELECT max(stream_timestamp) FROM fact_stream WHERE load_no < arrived.load_no), '-infinity')
), silver AS (
    SELECT DISTINCT ON (stream_id, stream_timestamp) * FROM bronze
), gold AS (
    SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC) = 1
), layers AS (
    SELECT 'source' AS layer, * FROM fact_stream
    UNION ALL SELECT 'bronze', * FROM bronze
    UNION ALL SELECT 'silver', * FROM silver
    UNION ALL SELECT 'gold', * FROM gold
)
SELECT CAST(stream_timestamp AS DATE) AS play_date,
       count(*) FILTER (layer = 'source') AS source_rows, count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows, count(*) FILTER (layer = 'gold') AS gold_rows,
       CAST(coalesce(sum(listen_duration) FILTER (layer = 'source'), 0) AS BIGINT) AS source_seconds,
       CAST(coalesce(sum(listen_duration) FILTER (layer = 'gold'), 0) AS BIGINT) AS gold_seconds
FROM layers GROUP BY play_date
