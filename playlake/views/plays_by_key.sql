SELECT *, count(*) AS copies FROM fact_stream GROUP BY ALL
