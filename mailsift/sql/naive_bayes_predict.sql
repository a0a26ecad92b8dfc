-- naive_bayes_predict: reference result in DuckDB SQL over the tables as views.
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
tfidf AS (SELECT c.mail_id, c.split, c.idx, c.value * i.idf AS value FROM cv c JOIN idf i USING (idx)),
counts AS (SELECT count(label) AS n, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
           FROM seg_mail WHERE split = 'train'),
vsize AS (SELECT count(*) AS v FROM vocab),
s AS (SELECT m.label, t.idx, sum(t.value) AS s FROM tfidf t JOIN seg_mail m USING (mail_id)
      WHERE m.split = 'train' GROUP BY m.label, t.idx),
grid AS (SELECT l.label, v.idx, v.term, coalesce(s.s, 0.0) AS s
         FROM vocab v CROSS JOIN (SELECT 0 AS label UNION ALL SELECT 1) l LEFT JOIN s ON s.label = l.label AND s.idx = v.idx),
totals AS (SELECT label, sum(s) AS total FROM grid GROUP BY label),
model AS (
  SELECT g.label::INTEGER AS label, g.idx::INTEGER AS idx, g.term,
         ln(((CASE WHEN g.label = 0 THEN counts.n0 ELSE counts.n1 END) + 1.0) / (counts.n + 2.0)) AS pi,
         ln((g.s + 1.0) / (t.total + vsize.v)) AS theta
  FROM grid g JOIN totals t USING (label), counts, vsize
),
pis AS (SELECT max(pi) FILTER (WHERE label = 0) AS p0, max(pi) FILTER (WHERE label = 1) AS p1 FROM model),
th AS (SELECT idx, max(theta) FILTER (WHERE label = 0) AS t0, max(theta) FILTER (WHERE label = 1) AS t1 FROM model GROUP BY idx),
x AS (SELECT t.mail_id, sum(t.value * th.t0) AS x0, sum(t.value * th.t1) AS x1 FROM tfidf t JOIN th USING (idx) GROUP BY t.mail_id),
sc AS (SELECT m.mail_id, m.split, p0 + coalesce(x0, 0.0) AS s0, p1 + coalesce(x1, 0.0) AS s1
       FROM seg_mail m LEFT JOIN x USING (mail_id), pis)
SELECT mail_id, split, s1 - s0 AS margin, CAST(round(s1, 9) > round(s0, 9) AS INTEGER) AS prediction FROM sc
