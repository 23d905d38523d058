WITH runs AS (
    SELECT DISTINCT load_no AS run FROM fact_stream
), users AS (
    SELECT * FROM runs JOIN dim_user ON load_no <= run
    QUALIFY row_number() OVER (PARTITION BY run, user_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
), tracks AS (
    SELECT * FROM runs JOIN dim_track ON load_no <= run
    QUALIFY row_number() OVER (PARTITION BY run, track_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
)
SELECT DISTINCT p.stream_id, p.load_no, p.user_id, p.track_id, p.listen_duration,
       u.tier, u.country, t.track_name, t.artist_id
FROM fact_stream p
LEFT JOIN users u ON p.user_id = u.user_id AND p.load_no = u.run
LEFT JOIN tracks t ON p.track_id = t.track_id AND p.load_no = t.run
