-- inbox_lateness: reference result in DuckDB SQL over the tables as views.
WITH firsts AS (
  SELECT mail_id, arg_min(sent_at, arrived_at) AS sent_at, min(arrived_at) AS arrived_at,
         coalesce(arg_min(text, arrived_at), '') AS text
  FROM inbox_mail GROUP BY mail_id
),
d AS (SELECT sent_at, (epoch_us(arrived_at) - epoch_us(sent_at)) / 1000000.0 AS delay FROM firsts WHERE sent_at IS NOT NULL)
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE delay > 3600)::BIGINT AS late, count(*) FILTER (WHERE delay < 0)::BIGINT AS early,
       max(delay)::DOUBLE AS max_delay_seconds
FROM d GROUP BY 1
