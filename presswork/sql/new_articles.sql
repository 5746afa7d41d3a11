-- First-seen document of every article id not yet stored.
SELECT _id, payload_id, doc_index, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index) AS rn
  FROM article_docs d WHERE _id IS NOT NULL
) x WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = x._id)
