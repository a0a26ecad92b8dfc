-- bernoulli_sample: reference result in DuckDB SQL over the tables as views.
SELECT mail_id FROM seg_mail
WHERE split = 'train' AND ('0x' || substr(md5('11:' || CAST(mail_id AS VARCHAR)), 1, 8))::BIGINT < 0.01 * 4294967296
