WITH user_versions AS (
    SELECT * FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY change_id DESC) = 1
), labelled AS (
    SELECT user_id, updated_at, nullif(upper(replace(trim(tier, ' '), 'ß', 'SS')), '') AS to_tier
    FROM user_versions WHERE to_tier IS NOT NULL
), stays AS (
    SELECT * FROM labelled
    QUALIFY to_tier IS DISTINCT FROM lag(to_tier) OVER (PARTITION BY user_id ORDER BY updated_at)
), moves AS (
    SELECT *, lag(to_tier) OVER in_order AS from_tier, lag(updated_at) OVER in_order AS old_start
    FROM stays
    WINDOW in_order AS (PARTITION BY user_id ORDER BY updated_at)
)
SELECT CAST(date_trunc('month', updated_at) AS DATE) AS month_start, from_tier, to_tier,
       count(*) AS moves, count(DISTINCT user_id) AS movers,
       avg((epoch_us(updated_at) - epoch_us(old_start)) / 86400000000) AS mean_days_before
FROM moves WHERE from_tier IS NOT NULL
GROUP BY 1, 2, 3
