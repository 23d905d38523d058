WITH arrivals AS (
    SELECT *, stream_timestamp > coalesce(
        (SELECT max(stream_timestamp) FROM fact_stream WHERE load_no < arrived.load_no), '-infinity') AS is_regular
    FROM fact_stream arrived
    WHERE stream_timestamp IS NOT NULL
), last_two AS (
    SELECT DISTINCT load_no FROM fact_stream ORDER BY load_no DESC LIMIT 2
)
SELECT * EXCLUDE (is_regular), if(is_regular, 'regular', 'backfill') AS flow_name
FROM arrivals
WHERE is_regular OR load_no <= (SELECT min(load_no) FROM last_two)
QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
