-- Catalogue rows with usable/unusable counts and bounding boxes.
WITH p AS (SELECT set_id, x, y, isfinite(x) AND isfinite(y) AS ok FROM points),
agg AS (SELECT set_id, count(*) FILTER (WHERE ok) AS n_points, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_unusable,
        count(DISTINCT (x + 0.0, y + 0.0)) FILTER (WHERE ok) AS n_distinct,
        min(x) FILTER (WHERE ok) AS min_x, max(x) FILTER (WHERE ok) AS max_x, min(y) FILTER (WHERE ok) AS min_y, max(y) FILTER (WHERE ok) AS max_y
        FROM p GROUP BY set_id)
SELECT s.set_id, s.name, coalesce(a.n_points, 0) AS n_points, coalesce(a.n_unusable, 0) AS n_unusable,
       coalesce(a.n_distinct, 0) AS n_distinct, a.min_x, a.max_x, a.min_y, a.max_y
FROM point_sets s LEFT JOIN agg a USING (set_id)
