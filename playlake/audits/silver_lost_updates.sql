WITH tracks AS (
    SELECT * FROM dim_track
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
), kept AS (
    SELECT * FROM dim_track QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY load_no) = 1
)
SELECT track_id, k.load_no AS kept_load_no, t.load_no AS latest_load_no,
       k.updated_at AS kept_updated_at, t.updated_at AS latest_updated_at,
       concat_ws(',',
           CASE WHEN k.album_name IS DISTINCT FROM t.album_name THEN 'album_name' END,
           CASE WHEN k.artist_id IS DISTINCT FROM t.artist_id THEN 'artist_id' END,
           CASE WHEN k.duration_sec IS DISTINCT FROM t.duration_sec THEN 'duration_sec' END,
           CASE WHEN k.is_explicit IS DISTINCT FROM t.is_explicit THEN 'is_explicit' END,
           CASE WHEN k.parent_track_id IS DISTINCT FROM t.parent_track_id THEN 'parent_track_id' END,
           CASE WHEN k.release_date IS DISTINCT FROM t.release_date THEN 'release_date' END,
           CASE WHEN k.royalty_rate IS DISTINCT FROM t.royalty_rate THEN 'royalty_rate' END,
           CASE WHEN k.track_name IS DISTINCT FROM t.track_name THEN 'track_name' END
       ) AS stale_columns
FROM kept k JOIN tracks t USING (track_id)
WHERE stale_columns <> ''
