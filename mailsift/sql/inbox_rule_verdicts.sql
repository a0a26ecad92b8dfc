-- inbox_rule_verdicts: reference result in DuckDB SQL over the tables as views.
WITH valid AS (
  SELECT mail_id, any_value(received_at) AS received_at, any_value(sender) AS sender,
         coalesce(any_value(text), '') AS text,
         CAST(any_value(regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS INTEGER) AS label
  FROM raw_mail WHERE regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('0', '1') GROUP BY mail_id
),
ranked AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(mail_id AS VARCHAR)), mail_id) AS rn,
                  count(*) OVER () AS total FROM valid),
split AS (SELECT mail_id, received_at, sender, text, label,
                 CASE WHEN rn <= floor(0.8 * total) THEN 'train' ELSE 'dev' END AS split FROM ranked),
rules AS (
  SELECT *, nullif(regexp_extract(text, '\(\[\p{Nd}{1,3}\.\p{Nd}{1,3}\.\p{Nd}{1,3}\.\p{Nd}{1,3}\]\)'), '') AS ip,
         CAST(regexp_matches(text, '[qQ][qQ][\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\p{Nd}') AS INTEGER) AS qq_loose,
         CAST(regexp_matches(text, '[qQ][qQ]:\p{Nd}') AS INTEGER) AS qq_strict
  FROM split
),
rep AS (
  SELECT ip, arg_max(label, (received_at, mail_id)) AS label, arg_max(mail_id, (received_at, mail_id)) AS last_mail_id,
         max(received_at) AS updated_at,
         count(*) FILTER (WHERE label = 1)::BIGINT AS n_spam, count(*) FILTER (WHERE label = 0)::BIGINT AS n_ham
  FROM rules WHERE split = 'train' AND ip IS NOT NULL GROUP BY ip
),
merged AS (
  SELECT coalesce(n.ip, s.ip) AS ip,
         CAST(CASE WHEN n.ip IS NOT NULL THEN n.label ELSE s.label END AS INTEGER) AS label,
         CASE WHEN n.ip IS NOT NULL THEN n.updated_at ELSE s.updated_at END AS updated_at,
         CASE WHEN n.ip IS NOT NULL THEN 'train' ELSE 'stored' END AS source
  FROM relay_reputation s FULL OUTER JOIN rep n ON s.ip = n.ip
),
firsts AS (
  SELECT mail_id, arg_min(sent_at, arrived_at) AS sent_at, min(arrived_at) AS arrived_at,
         coalesce(arg_min(text, arrived_at), '') AS text
  FROM inbox_mail GROUP BY mail_id
),
box AS (SELECT mail_id, nullif(regexp_extract(text, '\(\[\p{Nd}{1,3}\.\p{Nd}{1,3}\.\p{Nd}{1,3}\.\p{Nd}{1,3}\]\)'), '') AS ip,
               CAST(regexp_matches(text, '[qQ][qQ][\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\p{Nd}') AS INTEGER) AS qq FROM firsts)
SELECT b.mail_id, b.ip, b.qq, coalesce(m.label, -1)::INTEGER AS relay_verdict FROM box b LEFT JOIN merged m USING (ip)
