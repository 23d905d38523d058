WITH marks AS (
    SELECT load_no,
           max(max(updated_at)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM dim_track GROUP BY load_no
), on_time AS (
    SELECT dim_track.* FROM dim_track JOIN marks USING (load_no)
    WHERE updated_at IS NULL
       OR updated_at > greatest(date_trunc('millisecond', mark) - INTERVAL 1 HOUR, to_timestamp(0))
)
SELECT * REPLACE (replace(track_name, '-', ' ') AS track_name, upper(replace(album_name, 'ß', 'SS')) AS album_name),
       CASE WHEN duration_sec < 150 THEN 'low' WHEN duration_sec < 300 THEN 'medium' ELSE 'high' END AS durationFlag
FROM on_time
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY load_no) = 1
