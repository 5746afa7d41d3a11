-- Fetch delay after publication per route and UTC fetch month.
WITH d AS (SELECT DISTINCT payload_id, doc_index, fetched_at, _id, pub_date FROM article_docs),
l AS (SELECT split_part(payload_id, '/', 1) AS route, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS fetch_month, _id,
             epoch_us(fetched_at) - epoch_us(try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z')) AS lag FROM d)
SELECT route, fetch_month, count(*)::BIGINT AS documents, count(DISTINCT _id)::BIGINT AS articles,
       count(CASE WHEN lag > 30 * 86400000000 THEN 1 END)::BIGINT AS late_documents,
       floor(max(lag) / 86400000000)::BIGINT AS max_lag_days,
       round(avg(lag / 3600000000.0), 2) AS avg_lag_hours
FROM l GROUP BY 1, 2
