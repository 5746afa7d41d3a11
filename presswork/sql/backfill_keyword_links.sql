-- Distinct (keyword, article) pairs of bulk keyword rows whose article exists; the stray last character is removed.
SELECT DISTINCT try_cast(k.keyword_id AS BIGINT) AS keyword_id, left(k.article_id, length(k.article_id) - 1) AS article_id
FROM import_keyword k
WHERE NOT (k.keyword_id = 'keyword_id' AND k.keyword_name = 'keyword_name' AND k.keyword_value = 'keyword_value'
           AND k.keyword_rank = 'keyword_rank' AND k.major = 'major' AND k.article_id = 'article_id')
  AND EXISTS (SELECT 1 FROM import_article a WHERE a._id = left(k.article_id, length(k.article_id) - 1))
