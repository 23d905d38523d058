WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), activity AS (
    SELECT DISTINCT user_id, CAST(stream_timestamp AS DATE) AS active_on,
           min(CAST(stream_timestamp AS DATE)) OVER (PARTITION BY user_id) AS first_on
    FROM plays WHERE user_id IS NOT NULL AND stream_timestamp IS NOT NULL
)
SELECT play_date, count(DISTINCT user_id) FILTER (active_on = play_date) AS active_1d,
       count(DISTINCT user_id) FILTER (active_on > play_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       count(DISTINCT user_id) FILTER (first_on = play_date) AS new_listeners
FROM (SELECT DISTINCT active_on AS play_date FROM activity)
JOIN activity ON active_on BETWEEN play_date - 27 AND play_date
GROUP BY play_date
