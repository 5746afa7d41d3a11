-- API and archive records concatenated by column name, duplicates kept.
SELECT 'api' AS route, _id, abstract, web_url, pub_date, payload_id, doc_index, NULL::BIGINT AS source_line FROM article_docs
UNION ALL
SELECT 'archive', _id, abstract, web_url, pub_date, NULL, NULL, source_line FROM archive_rows
