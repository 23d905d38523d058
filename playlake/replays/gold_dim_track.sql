WITH versions AS (
    SELECT * FROM dim_track
    WHERE track_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, updated_at ORDER BY load_no DESC) = 1
)
SELECT *, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY track_id ORDER BY updated_at) AS valid_to
FROM versions
