SELECT * FROM dim_artist
WHERE updated_at IS NOT NULL AND trim(artist_name, ' ') <> '' AND genre IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY updated_at DESC, load_no DESC) = 1
