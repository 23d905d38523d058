WITH landed AS (
    SELECT * FROM dim_user arrived
    WHERE updated_at > coalesce(
        (SELECT max(updated_at) FROM dim_user WHERE load_no < arrived.load_no), '-infinity')
)
SELECT * FROM landed
