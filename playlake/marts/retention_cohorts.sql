WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
), users AS (
    SELECT * FROM dim_user
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
), cohorts AS (
    SELECT user_id, CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week,
           count(*) OVER (PARTITION BY date_trunc('week', signup_date)) AS cohort_size
    FROM users WHERE user_id IS NOT NULL AND signup_date IS NOT NULL
)
SELECT cohort_week, CAST((CAST(stream_timestamp AS DATE) - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM plays JOIN cohorts USING (user_id)
WHERE CAST(stream_timestamp AS DATE) >= cohort_week
GROUP BY 1, 2, 3
