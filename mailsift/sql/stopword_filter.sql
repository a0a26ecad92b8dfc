-- stopword_filter: reference result in DuckDB SQL over the tables as views.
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
kept AS (SELECT mail_id, list(term ORDER BY pos) AS toks FROM lo_words GROUP BY mail_id)
SELECT m.mail_id, m.split, coalesce(k.toks, []::VARCHAR[]) AS tokens
FROM seg_mail m LEFT JOIN kept k USING (mail_id)
