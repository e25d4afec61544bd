-- Non-empty grid cells of side D/(2*sqrt(2)) for D = 2, per set.
WITH usable AS (SELECT point_id, set_id, x, y FROM points WHERE isfinite(x) AND isfinite(y)), cells AS (SELECT *, CAST(round((x - (x % s)) / s) AS BIGINT) - CASE WHEN x % s < 0 THEN 1 ELSE 0 END AS i, CAST(round((y - (y % s)) / s) AS BIGINT) - CASE WHEN y % s < 0 THEN 1 ELSE 0 END AS j FROM (SELECT *, CAST(2.0 AS DOUBLE) / (2 * sqrt(2.0)) AS s FROM usable)), grid AS (SELECT set_id, i, j, count(*) AS size FROM cells GROUP BY ALL) SELECT set_id, i, j, size FROM grid
