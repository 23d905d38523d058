SELECT e.playlist_id, e.track_id, e.updated_at AS entry_at, t.track_name, t.updated_at AS changed_at
FROM playlist_tracks e
LEFT JOIN dim_track t ON e.track_id = t.track_id AND t.updated_at > e.updated_at
