SELECT session_id, load_no, distance_miles, CAST(distance_miles * 1.60934 AS FLOAT) AS distance_km
FROM app_sessions
