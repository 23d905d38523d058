WITH judged AS (
    SELECT load_no, [user_id IS NULL, track_id IS NULL, stream_timestamp IS NULL,
                     (listen_duration BETWEEN 0 AND 7200) IS NOT TRUE] AS failures
    FROM fact_stream
), verdicts AS (
    SELECT load_no, unnest(['has_user', 'has_track', 'has_time', 'sane_duration']) AS rule_name,
           unnest(failures) AS fails, list_sum(CAST(failures AS INTEGER[])) AS broken
    FROM judged
)
SELECT load_no, rule_name, count(*) FILTER (NOT fails) AS passed, count(*) FILTER (fails) AS failed,
       count(*) FILTER (fails AND broken = 1) AS failed_alone, count(*) FILTER (broken > 0) AS load_dropped
FROM verdicts GROUP BY load_no, rule_name
