-- Hits, false reports and misses of reservoir and sticky sampling per session.
WITH lines AS (SELECT DISTINCT session_id, batch_time, pos, line FROM item_lines),
valid AS (SELECT session_id, batch_time, pos, TRY_CAST(trim(line, ' ' || chr(9)) AS BIGINT) AS item FROM lines
          WHERE regexp_full_match(trim(line, ' ' || chr(9)), '[+-]?[0-9]+')),
items AS (SELECT session_id, batch_time, pos, item, row_number() OVER (PARTITION BY session_id ORDER BY batch_time, pos) - 1 AS seq
          FROM valid WHERE item IS NOT NULL), params AS (SELECT session_id, count(*) AS n FROM items GROUP BY session_id),
counts AS (SELECT session_id, item, count(*) AS count FROM items GROUP BY ALL),
truth AS (SELECT c.session_id, c.item, c.count FROM counts c JOIN params p USING (session_id) WHERE c.count >= CAST(0.07 AS DOUBLE) * p.n), res AS (SELECT session_id, seq, item FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY
       CAST(('0x' || substr(md5('42:reservoir:' || seq), 1, 13)) AS BIGINT) / CAST(4503599627370496 AS DOUBLE), seq) AS rn FROM items) WHERE rn <= 15),
res_items AS (SELECT DISTINCT session_id, item FROM res), adm AS (SELECT i.session_id, i.item, min(i.seq) AS first_seq FROM items i JOIN params p USING (session_id)
       WHERE CAST(('0x' || substr(md5('42:sticky:' || i.seq), 1, 13)) AS BIGINT) / CAST(4503599627370496 AS DOUBLE) <= CAST(249 AS DOUBLE) / p.n GROUP BY ALL),
sticky AS (SELECT a.session_id, a.item, a.first_seq, count(*) AS est_count FROM adm a JOIN items i ON i.session_id = a.session_id AND i.item = a.item AND i.seq >= a.first_seq GROUP BY ALL),
sticky_rep AS (SELECT s.* FROM sticky s JOIN params p USING (session_id) WHERE s.est_count >= (CAST(0.07 AS DOUBLE) - CAST(0.02 AS DOUBLE)) * p.n),
est AS (SELECT session_id, 'reservoir' AS method, item FROM res_items UNION ALL SELECT session_id, 'sticky', item FROM sticky_rep),
methods AS (SELECT session_id, method FROM params, (SELECT unnest(['reservoir', 'sticky']) AS method))
SELECT m.session_id, m.method,
  (SELECT count(*) FROM truth t WHERE t.session_id = m.session_id) AS n_true,
  (SELECT count(*) FROM est e WHERE e.session_id = m.session_id AND e.method = m.method) AS n_reported,
  (SELECT count(*) FROM est e JOIN truth t USING (session_id, item) WHERE e.session_id = m.session_id AND e.method = m.method) AS n_hit,
  (SELECT count(*) FROM est e ANTI JOIN truth t USING (session_id, item) WHERE e.session_id = m.session_id AND e.method = m.method) AS n_false,
  (SELECT count(*) FROM truth t WHERE t.session_id = m.session_id AND NOT EXISTS (SELECT 1 FROM est e WHERE e.session_id = t.session_id AND e.item = t.item AND e.method = m.method)) AS n_missed
FROM methods m
