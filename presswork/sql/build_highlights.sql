-- A headline row for every new article, ids above the stored maximum in first-seen order.
WITH new AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index) AS rn
                 FROM article_docs WHERE _id IS NOT NULL) x
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = x._id))
SELECT ((SELECT coalesce(max(highlight_id), 0) FROM wh_highlights)
        + row_number() OVER (ORDER BY fetched_at, payload_id, doc_index))::BIGINT AS highlight_id,
       _id AS article_id, headline.main AS main, headline.kicker AS kicker, headline.content_kicker AS content_kicker,
       headline.print_headline AS print_headline, headline.name AS name, headline.seo AS seo, headline.sub AS sub
FROM new
