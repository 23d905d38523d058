SELECT * FROM fact_stream
WHERE stream_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
