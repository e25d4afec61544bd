-- Items with count >= 0.07 * n per session.
WITH lines AS (SELECT DISTINCT session_id, batch_time, pos, line FROM item_lines),
valid AS (SELECT session_id, batch_time, pos, TRY_CAST(trim(line, ' ' || chr(9)) AS BIGINT) AS item FROM lines
          WHERE regexp_full_match(trim(line, ' ' || chr(9)), '[+-]?[0-9]+')),
items AS (SELECT session_id, batch_time, pos, item, row_number() OVER (PARTITION BY session_id ORDER BY batch_time, pos) - 1 AS seq
          FROM valid WHERE item IS NOT NULL), params AS (SELECT session_id, count(*) AS n FROM items GROUP BY session_id),
counts AS (SELECT session_id, item, count(*) AS count FROM items GROUP BY ALL),
truth AS (SELECT c.session_id, c.item, c.count FROM counts c JOIN params p USING (session_id) WHERE c.count >= CAST(0.07 AS DOUBLE) * p.n) SELECT session_id, item, count FROM truth
