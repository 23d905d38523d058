WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), users AS (
    SELECT * FROM dim_user
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
), tracks AS (
    SELECT * FROM dim_track
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
), counted AS (
    SELECT CAST(date_trunc('week', stream_timestamp) AS DATE) AS week_start,
           coalesce(nullif(upper(replace(trim(country, ' '), 'ß', 'SS')), ''), 'UNKNOWN') AS country,
           track_id, count(*) AS plays, count(DISTINCT p.user_id) AS listeners
    FROM plays p LEFT JOIN users u ON p.user_id = u.user_id
    WHERE stream_timestamp IS NOT NULL AND track_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT week_start, country, CAST(row_number() OVER chart AS INTEGER) AS chart_rank, track_id, track_name,
       plays, listeners
FROM counted LEFT JOIN tracks USING (track_id)
WINDOW chart AS (PARTITION BY week_start, country ORDER BY plays DESC, listeners DESC, track_id)
QUALIFY chart_rank <= 10
