SELECT DISTINCT movie_id, title, g AS genre FROM (
    SELECT movie_id, title, regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g') AS g
    FROM movies WHERE genres IS NOT NULL)
WHERE g <> ''
