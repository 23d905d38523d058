SELECT * FROM dim_user WHERE user_id IS NOT NULL
