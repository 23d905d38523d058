WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), users AS (
    SELECT * FROM dim_user
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
), tracks AS (
    SELECT * FROM dim_track
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
), favourites AS (
    SELECT user_id, artist_id AS top_artist_id
    FROM plays JOIN tracks USING (track_id) WHERE artist_id IS NOT NULL
    GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT user_id, tier, count(stream_id) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       count(DISTINCT CAST(stream_timestamp AS DATE)) AS active_days, max(stream_timestamp) AS last_play_at,
       top_artist_id
FROM users LEFT JOIN plays USING (user_id) LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, tier, top_artist_id
