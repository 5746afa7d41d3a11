-- Article increment of the daily load for the latest polled day, stamped at the following midnight (UTC).
WITH dday AS (SELECT max((fetched_at AT TIME ZONE 'UTC')::DATE) AS day FROM article_docs WHERE payload_id LIKE 'daily/%'),
f AS (SELECT d.*, row_number() OVER (PARTITION BY d._id ORDER BY d.fetched_at, d.payload_id, d.doc_index) AS rn
      FROM article_docs d, dday
      WHERE d.payload_id LIKE 'daily/%' AND d._id IS NOT NULL AND (d.fetched_at AT TIME ZONE 'UTC')::DATE = dday.day)
SELECT _id, coalesce(abstract, '') AS abstract, coalesce(web_url, '') AS web_url, coalesce(snippet, '') AS snippet,
       coalesce(lead_paragraph, '') AS lead_paragraph, coalesce(source, '') AS source,
       coalesce(document_type, '') AS document_type, coalesce(type_of_material, '') AS type_of_material,
       coalesce(uri, '') AS uri, try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') AS pub_date, word_count,
       ((SELECT day FROM dday) + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC' AS timestamp,
       coalesce(print_section, '') AS print_section, coalesce(print_page, '') AS print_page
FROM f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = f._id)
