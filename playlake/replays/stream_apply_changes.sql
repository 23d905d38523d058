WITH versions AS (
    SELECT * FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY change_id DESC) = 1
), compared AS (
    SELECT *, (user_name, country, tier, signup_date) AS tracked
    FROM versions
), flagged AS (
    SELECT *, row_number() OVER in_order = 1 OR tracked IS DISTINCT FROM lag(tracked) OVER in_order AS opens
    FROM compared
    WINDOW in_order AS (PARTITION BY user_id ORDER BY updated_at)
), runs AS (
    SELECT * EXCLUDE (tracked, opens),
           max(CASE WHEN opens THEN updated_at END) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_from
    FROM flagged
), last_rows AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY user_id, valid_from ORDER BY updated_at DESC) = 1
)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
FROM last_rows
