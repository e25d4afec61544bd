-- Sticky table over the first n = 100000 items per session, rate 249 / 100000.
WITH lines AS (SELECT DISTINCT session_id, batch_time, pos, line FROM item_lines),
valid AS (SELECT session_id, batch_time, pos, TRY_CAST(trim(line, ' ' || chr(9)) AS BIGINT) AS item FROM lines
          WHERE regexp_full_match(trim(line, ' ' || chr(9)), '[+-]?[0-9]+')),
items AS (SELECT session_id, batch_time, pos, item, row_number() OVER (PARTITION BY session_id ORDER BY batch_time, pos) - 1 AS seq
          FROM valid WHERE item IS NOT NULL), p AS (SELECT * FROM items WHERE seq < 100000),
adm AS (SELECT session_id, item, min(seq) AS first_seq FROM p
        WHERE CAST(('0x' || substr(md5('42:sticky:' || seq), 1, 13)) AS BIGINT) / CAST(4503599627370496 AS DOUBLE) <= CAST(249 AS DOUBLE) / 100000 GROUP BY ALL)
SELECT a.session_id, a.item, a.first_seq, count(*) AS est_count, count(*) >= (CAST(0.07 AS DOUBLE) - CAST(0.02 AS DOUBLE)) * 100000 AS reported
FROM adm a JOIN p ON p.session_id = a.session_id AND p.item = a.item AND p.seq >= a.first_seq GROUP BY ALL
