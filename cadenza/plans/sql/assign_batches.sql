SELECT track_id, ((row_number() OVER (ORDER BY track_id)) - 1) // 1000 AS batch_id
FROM (SELECT DISTINCT track_id FROM track_features)
