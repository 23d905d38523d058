SELECT * REPLACE (
    upper(replace(user_name, 'ß', 'SS')) AS user_name,
    upper(replace(country, 'ß', 'SS')) AS country
)
FROM dim_user
