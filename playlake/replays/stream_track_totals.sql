WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
)
SELECT track_id, count(*) AS plays,
       CAST(sum(CASE WHEN listen_duration BETWEEN 0 AND 7200 THEN listen_duration ELSE 0 END) AS BIGINT) AS listen_seconds
FROM plays WHERE track_id IS NOT NULL GROUP BY track_id
