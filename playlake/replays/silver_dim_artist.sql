WITH marks AS (
    SELECT load_no,
           max(max(updated_at)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM dim_artist GROUP BY load_no
), on_time AS (
    SELECT dim_artist.* FROM dim_artist JOIN marks USING (load_no)
    WHERE updated_at IS NULL
       OR updated_at > greatest(date_trunc('millisecond', mark) - INTERVAL 1 HOUR, to_timestamp(0))
)
SELECT * REPLACE (upper(replace(country, 'ß', 'SS')) AS country) FROM on_time
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY load_no) = 1
