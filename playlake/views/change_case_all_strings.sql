SELECT * REPLACE (
    upper(replace(artist_name, 'ß', 'SS')) AS artist_name,
    upper(replace(genre, 'ß', 'SS')) AS genre,
    upper(replace(country, 'ß', 'SS')) AS country,
    upper(replace(bio, 'ß', 'SS')) AS bio
)
FROM dim_artist
