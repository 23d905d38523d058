SELECT * FROM dim_user WHERE updated_at > TIMESTAMPTZ '2025-02-16 23:59:59.999999+00'
