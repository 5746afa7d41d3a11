-- Article increment of the monthly load for the latest saved month: new ids, first-seen document, UTC pub_date.
WITH m AS (SELECT max(substr(payload_id, 9, 7)) AS month FROM article_docs WHERE payload_id LIKE 'monthly/%'),
r AS (SELECT strptime(month || '-01 +0000', '%Y-%m-%d %z') AS lo,
             strptime(month || '-01 +0000', '%Y-%m-%d %z') + INTERVAL 1 MONTH AS hi FROM m),
b AS (SELECT d.*, try_strptime(d.pub_date, '%Y-%m-%dT%H:%M:%S%z') AS ts FROM article_docs d
      WHERE d.payload_id LIKE 'monthly/%' AND d._id IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index) AS rn
      FROM b, r WHERE ts >= r.lo AND ts < r.hi)
SELECT _id, abstract, web_url, snippet, lead_paragraph, source, document_type, type_of_material, uri,
       ts AS pub_date, word_count, NULL::TIMESTAMPTZ AS timestamp
FROM f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = f._id)
