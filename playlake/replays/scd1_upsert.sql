SELECT * FROM playlist_tracks
WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY updated_at DESC, load_no DESC) = 1
