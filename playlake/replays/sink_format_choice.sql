SELECT 'parquet' AS sink_format, * FROM dim_track
UNION ALL
SELECT 'orc', * FROM dim_track
