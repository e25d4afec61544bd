-- The landed point table: accepted lines of the first load of every file.
WITH first AS (SELECT file_name, min(landed_at) AS landed_at FROM point_lines GROUP BY ALL),
l AS (SELECT DISTINCT p.file_name, p.line_no, p.line, p.set_id FROM point_lines p JOIN first USING (file_name, landed_at)),
f AS (SELECT *, string_split(line, ',') AS parts FROM l),
t AS (SELECT file_name, line_no, set_id, len(parts) AS n, trim(parts[1], ' ' || chr(9)) AS fx, trim(parts[2], ' ' || chr(9)) AS fy FROM f
      WHERE trim(line, ' ' || chr(9)) <> ''),
v AS (SELECT file_name, line_no, set_id, TRY_CAST(fx AS DOUBLE) AS x, TRY_CAST(fy AS DOUBLE) AS y FROM t
      WHERE n = 2 AND regexp_full_match(fx, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND regexp_full_match(fy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT file_name, line_no, set_id, x, y FROM v WHERE isfinite(x) AND isfinite(y)
