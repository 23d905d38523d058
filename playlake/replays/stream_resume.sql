SELECT load_no, count(*) AS rows_read, count(*) AS rows_written FROM app_sessions GROUP BY load_no
