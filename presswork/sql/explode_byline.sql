-- One row per byline person with its 0-based position.
SELECT payload_id, doc_index, (i - 1)::INTEGER AS pos, _id,
       byline.person[i].firstname AS firstname, byline.person[i].middlename AS middlename,
       byline.person[i].lastname AS lastname, byline.person[i].qualifier AS qualifier,
       byline.person[i].title AS title, byline.person[i].role AS role,
       byline.person[i].organization AS organization, byline.person[i].rank AS rank,
       byline.original AS original, byline.organization AS organization_byline
FROM (SELECT *, unnest(range(1, len(byline.person) + 1)) AS i
      FROM (SELECT DISTINCT * FROM article_docs) WHERE _id IS NOT NULL AND len(byline.person) > 0)
