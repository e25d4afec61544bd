-- Per valid distinct run and session of its stream: accepted batches until the threshold.
WITH lines AS (SELECT DISTINCT session_id, batch_time, pos, line FROM item_lines),
valid AS (SELECT session_id, batch_time, pos, TRY_CAST(trim(line, ' ' || chr(9)) AS BIGINT) AS item FROM lines
          WHERE regexp_full_match(trim(line, ' ' || chr(9)), '[+-]?[0-9]+')),
items AS (SELECT session_id, batch_time, pos, item, row_number() OVER (PARTITION BY session_id ORDER BY batch_time, pos) - 1 AS seq
          FROM valid WHERE item IS NOT NULL),
runs AS (SELECT run_id, stream_id, threshold FROM run_params WHERE job = 'distinct' AND stream_id IS NOT NULL AND threshold >= 1),
ri AS (SELECT r.run_id, r.threshold, i.* FROM items i JOIN item_sessions s USING (session_id) JOIN runs r USING (stream_id)),
sizes AS (SELECT run_id, session_id, batch_time, any_value(threshold) AS threshold, count(*) AS size FROM ri GROUP BY ALL),
ledger AS (SELECT *, sum(size) OVER (PARTITION BY run_id, session_id ORDER BY batch_time ROWS UNBOUNDED PRECEDING) AS total FROM sizes),
acc AS (SELECT * FROM ledger WHERE total - size < threshold)
SELECT ri.run_id, ri.session_id, (SELECT count(*) FROM acc a WHERE a.run_id = ri.run_id AND a.session_id = ri.session_id) AS n_batches,
       count(*) AS n_processed, count(DISTINCT ri.item) AS n_distinct, max(ri.item) AS largest
FROM ri JOIN acc USING (run_id, session_id, batch_time) GROUP BY ri.run_id, ri.session_id
