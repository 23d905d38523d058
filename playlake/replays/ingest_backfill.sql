WITH landed AS (
    SELECT * FROM fact_stream arrived
    WHERE stream_timestamp > coalesce(
        (SELECT max(stream_timestamp) FROM fact_stream WHERE load_no < arrived.load_no), '-infinity')
), bronze AS (
    SELECT *, false AS backfilled FROM landed
    UNION ALL
    SELECT *, true FROM fact_stream WHERE stream_timestamp > TIMESTAMPTZ '2025-02-10 00:00:00+00'
)
SELECT stream_id, load_no, stream_timestamp, listen_duration,
       count(*) FILTER (NOT backfilled) AS regular_copies, count(*) FILTER (backfilled) AS backfill_copies
FROM bronze GROUP BY ALL
