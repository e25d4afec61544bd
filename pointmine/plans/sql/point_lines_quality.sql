-- Load statistics per point file.
WITH first AS (SELECT file_name, min(landed_at) AS landed_at FROM point_lines GROUP BY ALL),
l AS (SELECT DISTINCT p.file_name, p.line_no, p.line, p.set_id FROM point_lines p JOIN first USING (file_name, landed_at)),
f AS (SELECT *, string_split(line, ',') AS parts, trim(line, ' ' || chr(9)) = '' AS blank FROM l),
t AS (SELECT *, len(parts) AS n, trim(parts[1], ' ' || chr(9)) AS fx, trim(parts[2], ' ' || chr(9)) AS fy FROM f),
v AS (SELECT *, NOT blank AND n = 2 AND regexp_full_match(fx, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND regexp_full_match(fy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fx AS DOUBLE)) AND isfinite(TRY_CAST(fy AS DOUBLE)) AS ok FROM t),
loads AS (SELECT file_name, count(DISTINCT landed_at) AS n_loads FROM point_lines GROUP BY ALL)
SELECT v.file_name, any_value(v.set_id) AS set_id, any_value(loads.n_loads) AS n_loads, count(*) AS n_lines,
       count(*) FILTER (WHERE blank) AS n_blank, count(*) FILTER (WHERE NOT blank AND NOT coalesce(ok, false)) AS n_rejected,
       count(*) FILTER (WHERE coalesce(ok, false)) AS n_points,
       arg_min(lower(trim(line, ' ' || chr(9))) = 'x,y', line_no) AS has_header
FROM v JOIN loads USING (file_name) GROUP BY v.file_name
