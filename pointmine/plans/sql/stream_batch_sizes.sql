-- Batch ledger with running totals and acceptance for THRESHOLD = 10000.
WITH lines AS (SELECT DISTINCT session_id, batch_time, pos, line FROM item_lines),
valid AS (SELECT session_id, batch_time, pos, TRY_CAST(trim(line, ' ' || chr(9)) AS BIGINT) AS item FROM lines
          WHERE regexp_full_match(trim(line, ' ' || chr(9)), '[+-]?[0-9]+')),
items AS (SELECT session_id, batch_time, pos, item, row_number() OVER (PARTITION BY session_id ORDER BY batch_time, pos) - 1 AS seq
          FROM valid WHERE item IS NOT NULL), sizes AS (SELECT session_id, batch_time, count(*) AS size FROM items GROUP BY ALL),
ledger AS (SELECT *, sum(size) OVER (PARTITION BY session_id ORDER BY batch_time ROWS UNBOUNDED PRECEDING) AS total FROM sizes) SELECT session_id, batch_time, size, CAST(total AS BIGINT) AS total, total - size < 10000 AS accepted FROM ledger
