WITH marks AS (
    SELECT load_no,
           max(max(date)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM dim_date GROUP BY load_no
), on_time AS (
    SELECT dim_date.* FROM dim_date JOIN marks USING (load_no)
    WHERE date IS NULL
       OR date > greatest(date_trunc('millisecond', mark) - INTERVAL 1 HOUR, to_timestamp(0))
)
SELECT * REPLACE (upper(replace(day, 'ß', 'SS')) AS day) FROM on_time
QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY load_no) = 1
