WITH timed AS (
    SELECT *, CASE WHEN ended_ms BETWEEN -62135596800000 AND 253402300799999
                   THEN make_timestamptz(ended_ms * 1000) END AS moment
    FROM app_sessions
), marks AS (
    SELECT load_no,
           max(max(moment)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM timed GROUP BY load_no
), on_time AS (
    SELECT timed.* FROM timed JOIN marks USING (load_no)
    WHERE moment IS NULL
       OR moment > greatest(date_trunc('millisecond', mark) - INTERVAL 1 HOUR, to_timestamp(0))
)
SELECT * EXCLUDE (moment) FROM on_time
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY load_no) = 1
