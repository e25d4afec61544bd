-- Points with at most M = 5 neighbours within D = 2.
WITH usable AS (SELECT point_id, set_id, x, y FROM points WHERE isfinite(x) AND isfinite(y)), nbr AS (SELECT a.point_id, a.set_id, a.x, a.y, count(*) AS neighbors FROM usable a JOIN usable b ON a.set_id = b.set_id AND (b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y) <= CAST(2.0 AS DOUBLE) * CAST(2.0 AS DOUBLE) GROUP BY ALL) SELECT point_id, set_id, x, y, neighbors FROM nbr WHERE neighbors <= 5
