WITH versions AS (
    SELECT * FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY change_id DESC) = 1
)
SELECT *, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to
FROM versions
