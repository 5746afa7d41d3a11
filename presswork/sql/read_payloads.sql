-- Saved documents with UTC publication time and list sizes.
SELECT payload_id, doc_index, fetched_at, _id, section_name, news_desk,
       try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') AS pub_date,
       coalesce(len(keywords), 0)::INTEGER AS keyword_count,
       coalesce(len(byline.person), 0)::INTEGER AS person_count
FROM (SELECT DISTINCT * FROM article_docs)
