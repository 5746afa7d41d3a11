-- Byline people with a non-empty first and last name.
SELECT payload_id, doc_index, (i - 1)::INTEGER AS pos, _id,
       byline.person[i].firstname AS firstname, byline.person[i].middlename AS middlename,
       byline.person[i].lastname AS lastname, byline.person[i].rank AS rank
FROM (SELECT *, unnest(range(1, len(byline.person) + 1)) AS i
      FROM (SELECT DISTINCT * FROM article_docs) WHERE _id IS NOT NULL AND len(byline.person) > 0)
WHERE length(byline.person[i].firstname) > 0 AND length(byline.person[i].lastname) > 0
