SELECT * EXCLUDE (bio) FROM dim_artist
