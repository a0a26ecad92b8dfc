-- count_vectors: reference result in DuckDB SQL over the tables as views.
WITH seg_words AS (
  SELECT mail_id, split, label, tok AS term, pos
  FROM (SELECT mail_id, split, label, unnest(tokens) AS tok, unnest(generate_series(1, len(tokens))) AS pos
        FROM seg_mail) t
  WHERE NOT regexp_full_match(tok, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
),
tc AS (SELECT term, count(*)::BIGINT AS n FROM seg_words WHERE split = 'train' GROUP BY term),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS idx, n FROM tc WHERE n > 2),
dtc AS (SELECT mail_id, split, term, count(*)::BIGINT AS n FROM seg_words GROUP BY mail_id, split, term),
cv AS (SELECT d.mail_id, d.split, v.idx, d.n AS value FROM dtc d JOIN vocab v USING (term)),
ntrain AS (SELECT count(*) AS n FROM seg_mail WHERE split = 'train'),
dfs AS (SELECT term, count(DISTINCT mail_id)::BIGINT AS df FROM seg_words WHERE split = 'train' GROUP BY term),
idf AS (SELECT v.idx, v.term, d.df, ln(ntrain.n / d.df) AS idf FROM vocab v JOIN dfs d USING (term), ntrain),
tfidf AS (SELECT c.mail_id, c.split, c.idx, c.value * i.idf AS value FROM cv c JOIN idf i USING (idx))
SELECT mail_id, split, idx, value FROM cv
