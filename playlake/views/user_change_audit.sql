WITH user_versions AS (
    SELECT * FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY change_id DESC) = 1
), cells AS (
    SELECT user_id, updated_at, unnest(['user_name', 'country', 'tier', 'last_device']) AS column_name,
           unnest([user_name, country, tier, last_device]) AS new_value
    FROM user_versions
)
SELECT user_id, updated_at AS changed_at, column_name, lag(new_value) OVER in_order AS old_value, new_value
FROM cells
WINDOW in_order AS (PARTITION BY user_id, column_name ORDER BY updated_at)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
