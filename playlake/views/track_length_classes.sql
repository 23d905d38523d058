SELECT track_id, load_no, duration_sec,
       CASE WHEN duration_sec < 150 THEN 'low' WHEN duration_sec < 300 THEN 'medium' ELSE 'high' END AS durationFlag
FROM dim_track
