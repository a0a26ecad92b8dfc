-- qq_stream_alerts: reference result in DuckDB SQL over the tables as views.
WITH firsts AS (
  SELECT mail_id, arg_min(sent_at, arrived_at) AS sent_at, min(arrived_at) AS arrived_at,
         coalesce(arg_min(text, arrived_at), '') AS text
  FROM inbox_mail GROUP BY mail_id
)
SELECT mail_id, arrived_at FROM firsts WHERE regexp_matches(text, '[qQ][qQ][\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\p{Nd}')
