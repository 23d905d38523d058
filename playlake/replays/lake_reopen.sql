WITH artists AS (
    SELECT * FROM dim_artist
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY updated_at DESC, load_no DESC) = 1
), tracks AS (
    SELECT * FROM dim_track
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC, load_no DESC) = 1
)
SELECT artist_id, artist_name, genre, count(DISTINCT tracks.track_id) AS tracks, count(stream_id) AS play_records
FROM artists LEFT JOIN tracks USING (artist_id) LEFT JOIN fact_stream USING (track_id)
GROUP BY artist_id, artist_name, genre
