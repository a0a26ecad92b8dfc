-- class_doc_counts: reference result in DuckDB SQL over the tables as views.
SELECT count(*) FILTER (WHERE label = 1)::BIGINT AS spam_docs,
       count(*) FILTER (WHERE label = 0)::BIGINT AS ham_docs
FROM seg_mail WHERE split = 'train'
