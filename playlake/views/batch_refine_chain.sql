WITH tracks AS (
    SELECT * FROM dim_track
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
)
SELECT track_id, lower(track_name) AS track_name, artist_id, lower(album_name) AS album_name,
       duration_sec, release_date, is_explicit, updated_at, load_no
FROM tracks
