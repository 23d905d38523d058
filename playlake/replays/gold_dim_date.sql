WITH versions AS (
    SELECT * FROM dim_date
    WHERE date_key IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date_key, date ORDER BY load_no DESC) = 1
)
SELECT *, date AS valid_from, lead(date) OVER (PARTITION BY date_key ORDER BY date) AS valid_to
FROM versions
