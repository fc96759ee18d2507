WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, received_at DESC, rating DESC) AS rn
    FROM valid
), current AS (
    SELECT user_id, movie_id, rating, rated_at, received_at,
           ('0x' || substr(md5(concat_ws(':', '42', user_id, movie_id)), 1, 8))::BIGINT / 4294967296.0 < 0.1 AS held
    FROM ranked WHERE rn = 1
), fit AS (SELECT * FROM current WHERE NOT held), pairs AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS x, b.rating AS y
    FROM fit a JOIN fit b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
), sums AS (
    SELECT movie_a, movie_b, count(*) AS support,
           sum(x) sx, sum(y) sy, sum(x*y) sxy, sum(x*x) sxx, sum(y*y) syy
    FROM pairs GROUP BY movie_a, movie_b HAVING count(*) >= 2
), sims AS (
    SELECT movie_a, movie_b, support,
           CASE WHEN (support*sxx - sx*sx) > 0 AND (support*syy - sy*sy) > 0
                THEN (support*sxy - sx*sy) / sqrt((support*sxx - sx*sx) * (support*syy - sy*sy)) END AS similarity
    FROM sums
), minimums AS (SELECT unnest([2, 5, 10, 20])::BIGINT AS m), neigh AS (
    SELECT m, h.user_id, h.movie_id, sum(s.similarity * t.rating) / sum(s.similarity) AS prediction
    FROM current h JOIN fit t ON h.user_id = t.user_id
    JOIN sims s ON s.movie_a = least(h.movie_id, t.movie_id) AND s.movie_b = greatest(h.movie_id, t.movie_id)
    JOIN minimums ON s.support >= m
    WHERE h.held AND s.similarity > 0
    GROUP BY ALL
), everywhere AS (SELECT user_id, movie_id FROM neigh GROUP BY ALL HAVING count(*) = 4), scored AS (
    SELECT m, h.rating, n.prediction, e.user_id IS NOT NULL AS common
    FROM minimums JOIN current h ON h.held
    LEFT JOIN neigh n USING (m, user_id, movie_id) LEFT JOIN everywhere e USING (user_id, movie_id)
)
SELECT x.m AS min_support, (SELECT count(*) FROM sims WHERE similarity IS NOT NULL AND support >= x.m) AS n_pairs,
       (SELECT count(prediction) FROM scored s WHERE s.m = x.m) AS n_with_neighbors,
       (SELECT sqrt(avg((rating - coalesce(prediction, 0)) ^ 2)) FROM scored s WHERE s.m = x.m) AS rmse,
       (SELECT sqrt(avg((rating - prediction) ^ 2)) FROM scored s WHERE s.m = x.m AND common) AS rmse_common
FROM minimums x
