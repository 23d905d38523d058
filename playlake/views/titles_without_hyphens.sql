SELECT track_id, load_no, track_name, regexp_replace(track_name, '-', ' ', 'g') AS clean_name
FROM dim_track
