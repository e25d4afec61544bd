-- Arrival statistics per session.
WITH lines AS (SELECT DISTINCT session_id, batch_time, pos, line FROM item_lines),
valid AS (SELECT session_id, batch_time, pos, TRY_CAST(trim(line, ' ' || chr(9)) AS BIGINT) AS item FROM lines
          WHERE regexp_full_match(trim(line, ' ' || chr(9)), '[+-]?[0-9]+')),
items AS (SELECT session_id, batch_time, pos, item, row_number() OVER (PARTITION BY session_id ORDER BY batch_time, pos) - 1 AS seq
          FROM valid WHERE item IS NOT NULL),
r AS (SELECT session_id, count(*) AS n_rows, min(batch_time) AS first_batch, max(batch_time) AS last_batch FROM item_lines GROUP BY ALL),
d AS (SELECT session_id, count(*) AS n_distinct FROM (SELECT DISTINCT session_id, batch_time, pos FROM item_lines) GROUP BY ALL),
v AS (SELECT session_id, count(*) AS n_items FROM items GROUP BY ALL),
b AS (SELECT session_id, count(*) AS n_batches, count(*) FILTER (WHERE late) AS n_late FROM
      (SELECT session_id, batch_time, bool_or(received_at > batch_time + INTERVAL 60 SECOND) AS late FROM item_lines GROUP BY ALL) GROUP BY ALL)
SELECT r.session_id, x.stream_id, r.n_rows, r.n_rows - d.n_distinct AS n_replayed, d.n_distinct - coalesce(v.n_items, 0) AS n_rejected,
       coalesce(v.n_items, 0) AS n_items, b.n_batches, r.first_batch, r.last_batch, b.n_late
FROM r JOIN d USING (session_id) JOIN b USING (session_id) LEFT JOIN v USING (session_id) LEFT JOIN item_sessions x USING (session_id)
