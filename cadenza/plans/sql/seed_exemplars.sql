WITH vec AS (
    SELECT track_id, [*COLUMNS(* EXCLUDE (track_id))] AS f FROM track_features
), flagged AS (
    SELECT track_id, f, len(list_filter(f, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AS clean FROM vec
), points AS (
    SELECT track_id, any_value(f) AS features FROM flagged WHERE clean GROUP BY track_id
), clusters AS (
    SELECT range::INT AS cluster_id FROM range(16)
), ranked AS (
    SELECT c.cluster_id, p.track_id,
           row_number() OVER (
               PARTITION BY c.cluster_id
               ORDER BY ('0x' || substr(md5('42:' || c.cluster_id || ':' || p.track_id), 1, 8))::BIGINT, p.track_id) AS rn
    FROM clusters c CROSS JOIN points p
)
SELECT cluster_id, track_id FROM ranked WHERE rn <= 10
