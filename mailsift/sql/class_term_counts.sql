-- class_term_counts: reference result in DuckDB SQL over the tables as views.
WITH seg_words AS (
  SELECT mail_id, split, label, tok AS term, pos
  FROM (SELECT mail_id, split, label, unnest(tokens) AS tok, unnest(generate_series(1, len(tokens))) AS pos
        FROM seg_mail) t
  WHERE NOT regexp_full_match(tok, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
)
SELECT term, count(*) FILTER (WHERE label = 1)::BIGINT AS spam_n, count(*) FILTER (WHERE label = 0)::BIGINT AS ham_n
FROM seg_words WHERE split = 'train' AND label IS NOT NULL GROUP BY term
