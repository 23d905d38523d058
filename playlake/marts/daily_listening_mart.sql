WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), days AS (
    SELECT * FROM dim_date
    QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY date DESC NULLS LAST, load_no DESC) = 1
)
SELECT p.date_key, coalesce(nullif(upper(replace(trim(device_type, ' '), 'ß', 'SS')), ''), 'UNKNOWN') AS device_type,
       d.date, d.is_holiday, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       CAST(sum(CASE WHEN listen_duration BETWEEN 0 AND 7200 THEN listen_duration ELSE 0 END) AS BIGINT) AS listen_seconds
FROM plays p LEFT JOIN days d ON p.date_key = d.date_key
GROUP BY 1, 2, 3, 4
