-- Publication text as UTC 'Z' text and as the local calendar day.
SELECT payload_id, doc_index, pub_date,
       strftime(try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS pub_utc,
       try_strptime(substr(pub_date, 1, 19), '%Y-%m-%dT%H:%M:%S')::DATE AS pub_day
FROM (SELECT DISTINCT * FROM article_docs)
