-- First-seen document and number of distinct saved versions per article id.
WITH d AS (SELECT DISTINCT payload_id, doc_index, fetched_at, _id FROM article_docs WHERE _id IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index) AS rn,
             count(*) OVER (PARTITION BY _id) AS versions FROM d)
SELECT _id, payload_id, doc_index, fetched_at, versions::BIGINT AS versions FROM f WHERE rn = 1
