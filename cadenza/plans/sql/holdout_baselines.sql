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
), neigh AS (
    SELECT h.user_id, h.movie_id, sum(s.similarity * t.rating) / sum(s.similarity) AS prediction, count(*) AS n
    FROM current h JOIN fit t ON h.user_id = t.user_id
    JOIN sims s ON s.movie_a = least(h.movie_id, t.movie_id) AND s.movie_b = greatest(h.movie_id, t.movie_id)
    WHERE h.held AND s.similarity > 0
    GROUP BY h.user_id, h.movie_id
), scored AS (
    SELECT h.user_id, h.movie_id, h.rating, coalesce(n.prediction, 0.0) AS prediction,
           coalesce(n.n, 0)::BIGINT AS n_neighbors
    FROM current h LEFT JOIN neigh n USING (user_id, movie_id) WHERE h.held
), targets AS (
    SELECT s.rating, s.prediction AS item_similarity,
           (SELECT avg(rating) FROM fit f WHERE f.movie_id = s.movie_id) AS movie_mean,
           (SELECT avg(rating) FROM fit f WHERE f.user_id = s.user_id) AS user_mean,
           (SELECT avg(rating) FROM fit) AS overall_mean
    FROM scored s WHERE n_neighbors > 0
)
SELECT 'item_similarity' AS predictor, count(*) AS n, sqrt(avg((rating - item_similarity) ^ 2)) AS rmse, avg(abs(rating - item_similarity)) AS mae FROM targets
UNION ALL SELECT 'movie_mean', count(*), sqrt(avg((rating - movie_mean) ^ 2)), avg(abs(rating - movie_mean)) FROM targets
UNION ALL SELECT 'user_mean', count(*), sqrt(avg((rating - user_mean) ^ 2)), avg(abs(rating - user_mean)) FROM targets
UNION ALL SELECT 'overall_mean', count(*), sqrt(avg((rating - overall_mean) ^ 2)), avg(abs(rating - overall_mean)) FROM targets
