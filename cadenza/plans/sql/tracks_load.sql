SELECT track_id, set_subset, set_split,
       nullif(regexp_replace(genre_top, '^\s+|\s+$', '', 'g'), '') AS genre_top,
       title, artist_name, duration_s
FROM tracks
