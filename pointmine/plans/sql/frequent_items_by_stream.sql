-- Items with count >= 0.07 * n over all sessions of a stream.
WITH lines AS (SELECT DISTINCT session_id, batch_time, pos, line FROM item_lines),
valid AS (SELECT session_id, batch_time, pos, TRY_CAST(trim(line, ' ' || chr(9)) AS BIGINT) AS item FROM lines
          WHERE regexp_full_match(trim(line, ' ' || chr(9)), '[+-]?[0-9]+')),
items AS (SELECT session_id, batch_time, pos, item, row_number() OVER (PARTITION BY session_id ORDER BY batch_time, pos) - 1 AS seq
          FROM valid WHERE item IS NOT NULL), s AS (SELECT i.*, x.stream_id FROM items i JOIN item_sessions x USING (session_id)),
c AS (SELECT stream_id, item, count(*) AS count FROM s GROUP BY ALL),
n AS (SELECT stream_id, count(*) AS n FROM s GROUP BY ALL)
SELECT stream_id, item, count, count / CAST(n AS DOUBLE) AS share FROM c JOIN n USING (stream_id) WHERE count >= CAST(0.07 AS DOUBLE) * n
