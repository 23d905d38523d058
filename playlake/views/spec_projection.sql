SELECT track_id, load_no, concat_ws(', ', track_name, album_name) AS caption FROM dim_track
