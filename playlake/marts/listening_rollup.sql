WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), tracks AS (
    SELECT * FROM dim_track
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
), artists AS (
    SELECT * FROM dim_artist
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
), placed AS (
    SELECT nullif(upper(replace(trim(genre, ' '), 'ß', 'SS')), '') AS genre, t.artist_id, p.track_id, p.user_id
    FROM plays p
    LEFT JOIN tracks t ON p.track_id = t.track_id
    LEFT JOIN artists a ON t.artist_id = a.artist_id
)
SELECT CASE grouping(genre, artist_id, track_id)
            WHEN 0 THEN 'track' WHEN 1 THEN 'artist' WHEN 3 THEN 'genre' ELSE 'total' END AS grain,
       genre, artist_id, track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM placed GROUP BY ROLLUP (genre, artist_id, track_id)
HAVING count(*) > 0
