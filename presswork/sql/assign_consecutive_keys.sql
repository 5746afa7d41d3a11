-- Consecutive ids in arrival order.
SELECT payload_id, doc_index, row_number() OVER (ORDER BY fetched_at, payload_id, doc_index)::BIGINT AS row_id
FROM (SELECT DISTINCT payload_id, doc_index, fetched_at FROM article_docs)
