SELECT * FROM playlist_tracks
