-- Monthly loads over every saved month in order: each new id loaded by its earliest month, first-seen document there.
WITH b AS (SELECT d.*, try_strptime(d.pub_date, '%Y-%m-%dT%H:%M:%S%z') AS ts FROM article_docs d
           WHERE d.payload_id LIKE 'monthly/%' AND d._id IS NOT NULL),
m AS (SELECT *, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS load_month FROM b WHERE ts IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY load_month, fetched_at, payload_id, doc_index) AS rn FROM m)
SELECT _id, abstract, web_url, snippet, lead_paragraph, source, document_type, type_of_material, uri,
       ts AS pub_date, word_count, NULL::TIMESTAMPTZ AS timestamp, load_month
FROM f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = f._id)
