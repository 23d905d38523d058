WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), tracks AS (
    SELECT * FROM dim_track
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
), artists AS (
    SELECT * FROM dim_artist
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
), days AS (
    SELECT * FROM dim_date
    QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY date DESC NULLS LAST, load_no DESC) = 1
)
SELECT p.stream_id, p.listen_duration, t.track_id, t.track_name, a.artist_id, a.artist_name, a.genre,
       d.date, d.is_holiday
FROM plays p
LEFT JOIN tracks t ON p.track_id = t.track_id
LEFT JOIN artists a ON t.artist_id = a.artist_id
LEFT JOIN days d ON p.date_key = d.date_key
