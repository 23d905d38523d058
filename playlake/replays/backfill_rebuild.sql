WITH landed AS (
    SELECT * FROM fact_stream arrived
    WHERE stream_timestamp > coalesce(
        (SELECT max(stream_timestamp) FROM fact_stream WHERE load_no < arrived.load_no), '-infinity')
), old_gold AS (
    SELECT stream_id, arg_max(load_no, stream_timestamp) AS old_load_no FROM landed GROUP BY stream_id
), plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC) = 1
)
SELECT plays.* REPLACE (upper(replace(device_type, 'ß', 'SS')) AS device_type),
       CASE WHEN old_load_no IS NULL THEN 'added' WHEN old_load_no = load_no THEN 'same' ELSE 'replaced' END AS outcome
FROM plays LEFT JOIN old_gold USING (stream_id)
WHERE stream_timestamp IS NOT NULL
