SELECT * FROM dim_track WHERE updated_at IS NOT NULL
