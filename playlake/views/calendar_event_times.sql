SELECT date_key, load_no, date, CAST(date AS TIMESTAMPTZ) AS event_time FROM dim_date
