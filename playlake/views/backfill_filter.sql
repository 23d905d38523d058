SELECT * FROM fact_stream WHERE stream_timestamp > TIMESTAMPTZ '2025-02-10 00:00:00+00'
