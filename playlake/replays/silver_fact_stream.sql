WITH marks AS (
    SELECT load_no,
           max(max(stream_timestamp)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM fact_stream GROUP BY load_no
), on_time AS (
    SELECT fact_stream.* FROM fact_stream JOIN marks USING (load_no)
    WHERE stream_timestamp IS NULL
       OR stream_timestamp > greatest(date_trunc('millisecond', mark) - INTERVAL 1 HOUR, to_timestamp(0))
)
SELECT * REPLACE (upper(replace(device_type, 'ß', 'SS')) AS device_type) FROM on_time
QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY load_no) = 1
