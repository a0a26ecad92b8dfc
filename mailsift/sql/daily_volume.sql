-- daily_volume: reference result in DuckDB SQL over the tables as views.
WITH per AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, mail_id, count(*) AS copies,
         max(CASE WHEN regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('0', '1') THEN CAST(regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END) AS lab
  FROM raw_mail GROUP BY 1, 2
)
SELECT day, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS messages,
       count(lab)::BIGINT AS valid, count(*) FILTER (WHERE lab = 1)::BIGINT AS spam,
       count(*) FILTER (WHERE lab IS NULL)::BIGINT AS rejected
FROM per GROUP BY day
