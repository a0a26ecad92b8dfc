-- redelivery_report: reference result in DuckDB SQL over the tables as views.
WITH per AS (
  SELECT mail_id, min(arrived_at) AS first, max(arrived_at) AS last, count(*) AS copies FROM inbox_mail GROUP BY mail_id
)
SELECT CAST(timezone('UTC', first) AS DATE) AS day, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE copies > 1)::BIGINT AS redelivered, sum(copies - 1)::BIGINT AS extra_copies,
       max((epoch_us(last) - epoch_us(first)) / 1000000.0)::DOUBLE AS max_gap_seconds
FROM per GROUP BY 1
