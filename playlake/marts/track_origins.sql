WITH RECURSIVE tracks AS (
    SELECT * FROM dim_track
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
), chains AS (
    SELECT track_id, track_id AS origin_track_id, 0 AS depth,
           CASE WHEN parent_track_id IS NULL THEN 'rooted' ELSE 'dangling' END AS status
    FROM tracks WHERE parent_track_id IS NULL OR parent_track_id NOT IN (SELECT track_id FROM tracks)
    UNION ALL
    SELECT t.track_id, c.origin_track_id, c.depth + 1, c.status
    FROM chains c JOIN tracks t ON t.parent_track_id = c.track_id
)
SELECT track_id, origin_track_id, depth, coalesce(status, 'loop') AS status
FROM tracks LEFT JOIN chains USING (track_id)
