WITH winners AS (
    SELECT * FROM play_feed
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY play_id, changed_at ORDER BY load_no DESC) = 1
), history AS (
    SELECT play_id, user_id, track_id, listen_duration, device_type, load_no, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY play_id ORDER BY changed_at) AS valid_to
    FROM winners
    QUALIFY operation IS DISTINCT FROM 'delete'
)
SELECT 'history' AS target, * FROM history
UNION ALL
SELECT 'latest', * FROM history WHERE valid_to IS NULL
