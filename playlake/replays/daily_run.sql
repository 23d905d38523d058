WITH bronze_fact_stream AS (
    SELECT * FROM fact_stream arrived
    WHERE stream_timestamp > greatest(
        (SELECT max(stream_timestamp) FROM fact_stream WHERE load_no < arrived.load_no), '1970-01-01')
), bronze_dim_user AS (
    SELECT * FROM dim_user arrived
    WHERE updated_at > greatest(
        (SELECT max(updated_at) FROM dim_user WHERE load_no < arrived.load_no), '1970-01-01')
), bronze_dim_track AS (
    SELECT * FROM dim_track arrived
    WHERE updated_at > greatest(
        (SELECT max(updated_at) FROM dim_track WHERE load_no < arrived.load_no), '1970-01-01')
), bronze_dim_date AS (
    SELECT * FROM dim_date arrived
    WHERE date > greatest(
        (SELECT max(date) FROM dim_date WHERE load_no < arrived.load_no), '1970-01-01')
), plays AS (
    SELECT * FROM bronze_fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), users AS (
    SELECT * FROM bronze_dim_user
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
), tracks AS (
    SELECT * FROM bronze_dim_track
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
), days AS (
    SELECT * FROM bronze_dim_date
    QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY date DESC NULLS LAST, load_no DESC) = 1
), version_counts AS (
    SELECT user_id, count(DISTINCT updated_at) AS user_versions FROM bronze_dim_user GROUP BY user_id
)
SELECT p.stream_id, p.listen_duration, upper(replace(p.device_type, 'ß', 'SS')) AS device_type,
       u.user_id, upper(replace(u.user_name, 'ß', 'SS')) AS user_name,
       t.track_id, replace(t.track_name, '-', ' ') AS track_name,
       upper(replace(d.day, 'ß', 'SS')) AS day, v.user_versions
FROM plays p
LEFT JOIN users u ON p.user_id = u.user_id
LEFT JOIN version_counts v ON p.user_id = v.user_id
LEFT JOIN tracks t ON p.track_id = t.track_id
LEFT JOIN days d ON p.date_key = d.date_key
