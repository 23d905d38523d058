SELECT * REPLACE (
    lower(user_name) AS user_name,
    upper(replace(country, 'ß', 'SS')) AS country,
    lower(tier) AS tier
)
FROM dim_user
