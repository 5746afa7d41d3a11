-- Fact row of every new article: its monthly section key and its new headline id.
WITH new AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index) AS rn
                 FROM article_docs WHERE _id IS NOT NULL) x
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = x._id)),
firsts AS (
  SELECT section_name, news_desk, fetched_at, payload_id, doc_index FROM (
    SELECT *, row_number() OVER (PARTITION BY section_name, news_desk ORDER BY fetched_at, payload_id, doc_index) AS k
    FROM new) WHERE k = 1),
stored AS (SELECT section_name, news_desk, min(section_id) AS section_id FROM wh_section GROUP BY ALL),
created AS (
  SELECT f.section_name, f.news_desk,
         (SELECT coalesce(max(section_id), 0) FROM wh_section) + row_number() OVER (ORDER BY f.fetched_at, f.payload_id, f.doc_index) AS section_id
  FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.section_name IS NOT DISTINCT FROM f.section_name
                                                          AND s.news_desk IS NOT DISTINCT FROM f.news_desk)),
resolved AS (SELECT section_name, news_desk, section_id FROM stored UNION ALL SELECT * FROM created)
SELECT n._id AS article_id, r.section_id::BIGINT AS section_id,
       ((SELECT coalesce(max(highlight_id), 0) FROM wh_highlights)
        + row_number() OVER (ORDER BY n.fetched_at, n.payload_id, n.doc_index))::BIGINT AS highlight_id
FROM new n JOIN resolved r ON r.section_name IS NOT DISTINCT FROM n.section_name AND r.news_desk IS NOT DISTINCT FROM n.news_desk
