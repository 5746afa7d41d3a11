-- Stored articles without section, authors or keywords that their first saved document supplies.
WITH saved AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index) AS rn
                 FROM article_docs WHERE _id IS NOT NULL) x
  WHERE rn = 1 AND EXISTS (SELECT 1 FROM wh_article a WHERE a._id = x._id))
SELECT _id AS article_id, 'fact' AS part, 1::BIGINT AS links FROM saved s
WHERE NOT EXISTS (SELECT 1 FROM wh_fact_article f WHERE f.article_id = s._id)
UNION ALL
SELECT _id, 'authors', len(list_distinct(list_transform(byline.person, lambda p:
       to_json([p.firstname, p.middlename, p.lastname])::VARCHAR)))::BIGINT FROM saved s
WHERE len(byline.person) > 0 AND NOT EXISTS (SELECT 1 FROM wh_article_author f WHERE f.articleid = s._id)
UNION ALL
SELECT _id, 'keywords', len(list_distinct(list_transform(keywords, lambda k: to_json([k.name, k.value])::VARCHAR)))::BIGINT
FROM saved s
WHERE len(keywords) > 0 AND NOT EXISTS (SELECT 1 FROM wh_article_keyword f WHERE f.article_id = s._id)
