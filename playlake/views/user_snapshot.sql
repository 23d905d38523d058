WITH user_versions AS (
    SELECT * FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY change_id DESC) = 1
), history AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to FROM user_versions
), instants AS (
    SELECT CAST(unnest(['2025-02-01', '2025-03-01', '2025-04-01']) || ' 00:00:00+00' AS TIMESTAMPTZ) AS as_of
)
SELECT as_of, user_id, user_name, country, tier, updated_at AS valid_from, valid_to
FROM instants JOIN history ON updated_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, user_id ORDER BY updated_at DESC) = 1
