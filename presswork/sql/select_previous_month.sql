-- Saved documents published (UTC) in the latest month that has saved monthly responses.
WITH m AS (SELECT max(substr(payload_id, 9, 7)) AS month FROM article_docs WHERE payload_id LIKE 'monthly/%'),
r AS (SELECT strptime(month || '-01 +0000', '%Y-%m-%d %z') AS lo,
             strptime(month || '-01 +0000', '%Y-%m-%d %z') + INTERVAL 1 MONTH AS hi FROM m)
SELECT payload_id, doc_index, _id, try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') AS pub_date
FROM article_docs, r
WHERE try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') >= r.lo AND try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') < r.hi
