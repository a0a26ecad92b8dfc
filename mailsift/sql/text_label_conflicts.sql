-- text_label_conflicts: reference result in DuckDB SQL over the tables as views.
WITH valid AS (
  SELECT mail_id, any_value(received_at) AS received_at, any_value(sender) AS sender,
         coalesce(any_value(text), '') AS text,
         CAST(any_value(regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS INTEGER) AS label
  FROM raw_mail WHERE regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('0', '1') GROUP BY mail_id
)
SELECT text, count(*)::BIGINT AS messages, count(*) FILTER (WHERE label = 1)::BIGINT AS n_spam,
       count(*) FILTER (WHERE label = 0)::BIGINT AS n_ham
FROM valid GROUP BY text
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
