WITH marks AS (
    SELECT load_no,
           max(max(stream_timestamp)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM fact_stream GROUP BY load_no
), counted AS (
    SELECT *, date_trunc('hour', stream_timestamp) AS hour_start
    FROM fact_stream JOIN marks USING (load_no)
    WHERE hour_start + INTERVAL 1 HOUR > greatest(mark - INTERVAL 1 HOUR, to_timestamp(0))
)
SELECT hour_start, coalesce(nullif(upper(replace(trim(device_type, ' '), 'ß', 'SS')), ''), 'UNKNOWN') AS device_type,
       count(*) AS records,
       CAST(sum(CASE WHEN listen_duration BETWEEN 0 AND 7200 THEN listen_duration ELSE 0 END) AS BIGINT) AS listen_seconds
FROM counted
WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(stream_timestamp) - INTERVAL 1 HOUR FROM fact_stream)
GROUP BY 1, 2
