-- Distinct items of the reservoir sample per session.
WITH lines AS (SELECT DISTINCT session_id, batch_time, pos, line FROM item_lines),
valid AS (SELECT session_id, batch_time, pos, TRY_CAST(trim(line, ' ' || chr(9)) AS BIGINT) AS item FROM lines
          WHERE regexp_full_match(trim(line, ' ' || chr(9)), '[+-]?[0-9]+')),
items AS (SELECT session_id, batch_time, pos, item, row_number() OVER (PARTITION BY session_id ORDER BY batch_time, pos) - 1 AS seq
          FROM valid WHERE item IS NOT NULL), res AS (SELECT session_id, seq, item FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY
       CAST(('0x' || substr(md5('42:reservoir:' || seq), 1, 13)) AS BIGINT) / CAST(4503599627370496 AS DOUBLE), seq) AS rn FROM items) WHERE rn <= 15),
res_items AS (SELECT DISTINCT session_id, item FROM res) SELECT session_id, item FROM res_items
