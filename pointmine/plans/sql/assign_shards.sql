-- Shard of every usable point for L = 4.
WITH usable AS (SELECT point_id, set_id, x, y FROM points WHERE isfinite(x) AND isfinite(y)) SELECT point_id, set_id, CAST(point_id % 4 AS INTEGER) AS shard FROM usable
