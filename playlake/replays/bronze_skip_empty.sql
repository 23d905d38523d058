WITH landed AS (
    SELECT * FROM dim_date arrived
    WHERE date > coalesce(
        (SELECT max(date) FROM dim_date WHERE load_no < arrived.load_no), '-infinity')
)
SELECT load_no, count(*) AS rows_landed, max(date) AS newest_date FROM landed GROUP BY load_no
