-- inbox_dedupe_stream: reference result in DuckDB SQL over the tables as views.
WITH firsts AS (
  SELECT mail_id, arg_min(sent_at, arrived_at) AS sent_at, min(arrived_at) AS arrived_at,
         coalesce(arg_min(text, arrived_at), '') AS text
  FROM inbox_mail GROUP BY mail_id
)
SELECT mail_id, sent_at, arrived_at, text FROM firsts
