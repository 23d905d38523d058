WITH converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(slot, ' *[+-]?[0-9]+ *') THEN TRY_CAST(slot AS INTEGER) END AS slot_value,
           CASE WHEN regexp_full_match(added_on, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(added_on, ' ') >= '0001'
                THEN TRY_CAST(added_on AS DATE) END AS added_value
    FROM playlist_tracks
)
SELECT playlist_id, track_id, user_id, slot_value AS slot, added_value AS added_on, remark, updated_at, load_no,
       '{' || nullif(concat_ws(',',
           CASE WHEN slot_value IS NULL THEN '"slot":' || to_json(c.slot) END,
           CASE WHEN added_value IS NULL THEN '"added_on":' || to_json(c.added_on) END), '') || '}' AS _rescued_data
FROM converted c
