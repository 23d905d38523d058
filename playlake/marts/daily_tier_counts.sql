WITH user_versions AS (
    SELECT * FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY change_id DESC) = 1
), history AS (
    SELECT *, lead(updated_at, 1, 'infinity') OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to
    FROM user_versions
), calendar AS (
    SELECT DISTINCT date AS snapshot_date, CAST(date AS TIMESTAMPTZ) AS midnight FROM dim_date
)
SELECT snapshot_date, coalesce(nullif(upper(replace(trim(tier, ' '), 'ß', 'SS')), ''), 'UNKNOWN') AS tier,
       count(*) AS accounts
FROM calendar JOIN history ON updated_at <= midnight AND midnight < valid_to
GROUP BY 1, 2
