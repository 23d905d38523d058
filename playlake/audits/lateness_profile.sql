WITH marks AS (
    SELECT load_no,
           max(max(stream_timestamp)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM fact_stream GROUP BY load_no
), limits AS (
    SELECT unnest([0, 1, 6, 24, 72, 168, 336]) AS delay_hours
), per_play AS (
    SELECT delay_hours, count(stream_id) AS records,
           count(*) FILTER (stream_timestamp <= mark - to_hours(delay_hours)) AS late
    FROM limits LEFT JOIN (fact_stream JOIN marks USING (load_no)) ON true
    GROUP BY delay_hours, stream_id
)
SELECT delay_hours, CAST(sum(late) AS BIGINT) AS late_rows, sum(late) / nullif(sum(records), 0) AS late_share,
       count(*) FILTER (late = records AND records > 0) AS lost_plays
FROM per_play GROUP BY delay_hours
