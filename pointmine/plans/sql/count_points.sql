-- Rows, usable points and unusable rows per point set.
SELECT set_id, count(*) AS n_rows, count(*) FILTER (WHERE isfinite(x) AND isfinite(y)) AS n_points,
       count(*) - count(*) FILTER (WHERE isfinite(x) AND isfinite(y)) AS n_unusable
FROM points GROUP BY set_id
