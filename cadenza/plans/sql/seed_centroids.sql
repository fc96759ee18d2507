WITH vec AS (
    SELECT track_id, [*COLUMNS(* EXCLUDE (track_id))] AS f FROM track_features
), flagged AS (
    SELECT track_id, f, len(list_filter(f, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AS clean FROM vec
), points AS (
    SELECT track_id, any_value(f) AS features FROM flagged WHERE clean GROUP BY track_id
), first_batch AS (
    SELECT * FROM points ORDER BY track_id LIMIT 1000
), hashed AS (
    SELECT *, ('0x' || substr(md5('42:' || track_id), 1, 8))::BIGINT AS h FROM first_batch
)
SELECT (row_number() OVER (ORDER BY h, track_id) - 1)::INT AS cluster_id, track_id, features AS centroid
FROM hashed ORDER BY h, track_id LIMIT 16
