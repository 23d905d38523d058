WITH versions AS (
    SELECT * FROM dim_track
    WHERE track_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, updated_at ORDER BY load_no DESC) = 1
), compared AS (
    SELECT *, (track_name, artist_id, album_name, duration_sec, release_date, is_explicit, parent_track_id) AS tracked
    FROM versions
), flagged AS (
    SELECT *, row_number() OVER in_order = 1 OR tracked IS DISTINCT FROM lag(tracked) OVER in_order AS opens
    FROM compared
    WINDOW in_order AS (PARTITION BY track_id ORDER BY updated_at)
), runs AS (
    SELECT * EXCLUDE (tracked, opens),
           max(CASE WHEN opens THEN updated_at END) OVER (PARTITION BY track_id ORDER BY updated_at) AS valid_from
    FROM flagged
), last_rows AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY track_id, valid_from ORDER BY updated_at DESC) = 1
)
SELECT *, lead(valid_from) OVER (PARTITION BY track_id ORDER BY valid_from) AS valid_to
FROM last_rows
