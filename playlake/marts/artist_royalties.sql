WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), track_versions AS (
    SELECT * FROM dim_track
    WHERE track_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, updated_at ORDER BY load_no DESC) = 1
), artists AS (
    SELECT * FROM dim_artist
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
)
SELECT CAST(date_trunc('month', stream_timestamp) AS DATE) AS month_start, t.artist_id, a.artist_name,
       count(*) AS payable_plays, count(*) FILTER (royalty_rate IS NULL) AS unpriced_plays,
       CAST(coalesce(sum(royalty_rate), 0) AS DECIMAL(19, 6)) AS amount
FROM plays p
ASOF LEFT JOIN track_versions t ON p.track_id = t.track_id AND p.stream_timestamp >= t.updated_at
LEFT JOIN artists a ON t.artist_id = a.artist_id
WHERE stream_timestamp IS NOT NULL AND listen_duration >= 30
GROUP BY 1, 2, 3
