WITH changes AS (
    SELECT 'dim_user' AS table_name, user_id AS key_value, updated_at AS sequence_time, load_no,
           json_array(user_name, country, tier, signup_date, last_device) AS content
    FROM dim_user
    UNION ALL
    SELECT 'dim_track', track_id, updated_at, load_no,
           json_array(track_name, artist_id, album_name, duration_sec, release_date, is_explicit, royalty_rate,
                      parent_track_id)
    FROM dim_track
    UNION ALL
    SELECT 'dim_date', date_key, CAST(date AS TIMESTAMPTZ), load_no, json_array(day, is_holiday) FROM dim_date
    UNION ALL
    SELECT 'dim_artist', artist_id, updated_at, load_no, json_array(artist_name, genre, country, bio) FROM dim_artist
    UNION ALL
    SELECT 'fact_stream', stream_id, stream_timestamp, load_no,
           json_array(user_id, track_id, date_key, listen_duration, device_type)
    FROM fact_stream
)
SELECT table_name, key_value, sequence_time, count(DISTINCT content) AS variants, count(*) AS row_count,
       min(load_no) AS first_load_no, max(load_no) AS last_load_no
FROM changes
WHERE key_value IS NOT NULL AND sequence_time IS NOT NULL
GROUP BY table_name, key_value, sequence_time
HAVING variants > 1
