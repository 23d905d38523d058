WITH marks AS (
    SELECT load_no,
           max(max(stream_timestamp)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM fact_stream GROUP BY load_no
)
SELECT fact_stream.*, greatest(date_trunc('millisecond', mark) - INTERVAL 1 HOUR, to_timestamp(0)) AS cutoff
FROM fact_stream JOIN marks USING (load_no)
WHERE stream_timestamp <= cutoff
