WITH vec AS (
    SELECT track_id, [*COLUMNS(* EXCLUDE (track_id))] AS f FROM track_features
), flagged AS (
    SELECT track_id, f, len(list_filter(f, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AS clean FROM vec
), points AS (
    SELECT track_id, any_value(f) AS features FROM flagged WHERE clean GROUP BY track_id
), status AS (
    SELECT track_id, bool_or(clean) AS clean FROM flagged GROUP BY track_id
)
SELECT t.set_subset, count(*) AS n_tracks,
       count(*) FILTER (WHERE s.clean) AS n_clean,
       count(*) FILTER (WHERE NOT s.clean) AS n_unclean,
       count(*) FILTER (WHERE s.clean IS NULL) AS n_missing
FROM tracks t LEFT JOIN status s USING (track_id)
GROUP BY t.set_subset
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE clean), count(*) FILTER (WHERE NOT clean), 0
FROM status WHERE track_id NOT IN (SELECT track_id FROM tracks)
HAVING count(*) > 0
