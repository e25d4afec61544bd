-- Usable points and exact outliers (D = 2, M = 5) per set and reporting device.
WITH usable AS (SELECT point_id, set_id, x, y, coalesce(source, 'unknown') AS source FROM points WHERE isfinite(x) AND isfinite(y)),
nbr AS (SELECT a.point_id, count(*) AS neighbors FROM usable a JOIN usable b ON a.set_id = b.set_id
        AND (b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y) <= CAST(2.0 AS DOUBLE) * CAST(2.0 AS DOUBLE) GROUP BY ALL)
SELECT u.set_id, u.source, count(*) AS n_points, count(*) FILTER (WHERE n.neighbors <= 5) AS n_outliers,
       (count(*) FILTER (WHERE n.neighbors <= 5)) / CAST(count(*) AS DOUBLE) AS outlier_share
FROM usable u JOIN nbr n USING (point_id) GROUP BY ALL
