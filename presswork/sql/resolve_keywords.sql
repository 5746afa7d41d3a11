-- Keyword ids per (value, name) for the keywords of new articles; new ids in first-occurrence order.
WITH new AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index) AS rn
                 FROM article_docs WHERE _id IS NOT NULL) x
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = x._id)),
occ AS (
  SELECT fetched_at, payload_id, doc_index, i AS pos, keywords[i].name AS keyword_name,
         keywords[i].value AS keyword_value, keywords[i].major AS major
  FROM (SELECT *, unnest(range(1, len(keywords) + 1)) AS i FROM new WHERE len(keywords) > 0)),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY keyword_value, keyword_name
                                              ORDER BY fetched_at, payload_id, doc_index, pos) AS k FROM occ) WHERE k = 1),
stored AS (
  SELECT keyword_value, keyword_name, keyword_id, major FROM (
    SELECT *, row_number() OVER (PARTITION BY keyword_value, keyword_name ORDER BY keyword_id) AS k FROM wh_keyword) WHERE k = 1)
SELECT f.keyword_name, f.keyword_value, s.major, s.keyword_id::BIGINT AS keyword_id, false AS is_new
FROM firsts f JOIN stored s ON s.keyword_value IS NOT DISTINCT FROM f.keyword_value AND s.keyword_name IS NOT DISTINCT FROM f.keyword_name
UNION ALL
SELECT f.keyword_name, f.keyword_value, f.major,
       ((SELECT coalesce(max(keyword_id), 0) FROM wh_keyword)
        + row_number() OVER (ORDER BY f.fetched_at, f.payload_id, f.doc_index, f.pos))::BIGINT, true
FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.keyword_value IS NOT DISTINCT FROM f.keyword_value
                                                     AND s.keyword_name IS NOT DISTINCT FROM f.keyword_name)
