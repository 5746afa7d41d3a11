-- One headline row per saved document, missing fields NULL.
SELECT payload_id, doc_index, _id, headline.main AS main, headline.kicker AS kicker,
       headline.content_kicker AS content_kicker, headline.print_headline AS print_headline,
       headline.name AS name, headline.seo AS seo, headline.sub AS sub
FROM (SELECT DISTINCT * FROM article_docs) WHERE _id IS NOT NULL
