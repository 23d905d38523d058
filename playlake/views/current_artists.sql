WITH artists AS (
    SELECT * FROM dim_artist
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY updated_at DESC NULLS LAST, load_no DESC) = 1
)
SELECT artist_id, artist_name, genre, country, updated_at AS valid_from
FROM artists WHERE updated_at IS NOT NULL
