WITH described AS (
    SELECT 'dim_user' AS table_name, column_name, column_type FROM (DESCRIBE dim_user)
    UNION ALL SELECT 'dim_track' AS table_name, column_name, column_type FROM (DESCRIBE dim_track)
    UNION ALL SELECT 'dim_date' AS table_name, column_name, column_type FROM (DESCRIBE dim_date)
    UNION ALL SELECT 'dim_artist' AS table_name, column_name, column_type FROM (DESCRIBE dim_artist)
    UNION ALL SELECT 'fact_stream' AS table_name, column_name, column_type FROM (DESCRIBE fact_stream)
), cells AS (
    SELECT 'dim_user' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM dim_user)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_track' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM dim_track)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_date' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM dim_date)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_artist' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM dim_artist)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_stream' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM fact_stream)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT d.table_name, d.column_name, count(c.column_name) AS row_count,
       count(c.column_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN column_type = 'VARCHAR' THEN CAST(max(length(cell)) AS INTEGER) END AS max_length
FROM described d LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name, column_type
