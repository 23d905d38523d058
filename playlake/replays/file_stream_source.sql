SELECT *, CAST(NULL AS VARCHAR) AS _rescued_data FROM dim_artist
