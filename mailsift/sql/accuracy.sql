-- accuracy: reference result in DuckDB SQL over the tables as views.
WITH stops AS (
  SELECT DISTINCT regexp_replace(word, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS word FROM stop_words WHERE regexp_replace(word, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
),
seg_words AS (
  SELECT mail_id, split, label, tok AS term, pos
  FROM (SELECT mail_id, split, label, unnest(tokens) AS tok, unnest(generate_series(1, len(tokens))) AS pos
        FROM seg_mail) t
  WHERE NOT regexp_full_match(tok, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
),
lo_words AS (SELECT * FROM seg_words WHERE term NOT IN (SELECT word FROM stops)),
docs AS (
  SELECT count(*) FILTER (WHERE label = 1) AS ns, count(*) FILTER (WHERE label = 0) AS nh
  FROM seg_mail WHERE split = 'train'
),
tcounts AS (
  SELECT term, count(*) FILTER (WHERE label = 1) AS spam_n, count(*) FILTER (WHERE label = 0) AS ham_n
  FROM lo_words WHERE split = 'train' GROUP BY term
),
weights AS (
  SELECT term, spam_n, ham_n,
         ln((CASE WHEN spam_n > 0 THEN spam_n ELSE 1e-30 END) / ns)
           - ln((CASE WHEN ham_n > 0 THEN ham_n ELSE 1e-30 END) / nh) AS weight
  FROM tcounts, docs
),
dwords AS (SELECT DISTINCT mail_id, term FROM lo_words),
sums AS (
  SELECT d.mail_id, sum(coalesce(w.weight, ln(1e-30 / ns) - ln(1e-30 / nh))) AS s
  FROM dwords d LEFT JOIN weights w USING (term), docs GROUP BY d.mail_id
),
scores AS (
  SELECT m.mail_id, m.split, m.label, ln(ns / nh) + coalesce(s.s, 0.0) AS score
  FROM seg_mail m LEFT JOIN sums s USING (mail_id), docs
),
scored AS (SELECT *, CAST(round(score, 9) > 0 AS INTEGER) AS prediction FROM scores)
SELECT split, count(*)::BIGINT AS n, count(*) FILTER (WHERE prediction = label)::BIGINT AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM scored WHERE split IN ('train', 'dev') AND label IS NOT NULL GROUP BY split
