WITH genres AS (
    SELECT DISTINCT movie_id, g AS genre FROM (
        SELECT movie_id, regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g') AS g
        FROM movies WHERE genres IS NOT NULL AND movie_id IS NOT NULL)
    WHERE g <> ''
)
SELECT movie_id, genre FROM genres
