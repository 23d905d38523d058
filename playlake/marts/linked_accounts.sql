WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, device_id FROM app_sessions WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id AS src, b.user_id AS dst FROM uses a JOIN uses b USING (device_id)
), reached AS (
    SELECT user_id, user_id AS origin FROM uses
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = user_id WHERE origin < dst
), members AS (
    SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id
), sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT device_id) AS group_devices
    FROM members JOIN uses USING (user_id) GROUP BY group_id
)
SELECT user_id, group_id, group_users, group_devices FROM members JOIN sizes USING (group_id)
