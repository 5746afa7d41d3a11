-- One bridge row per (new article, name triple) with the rank of its first byline entry.
WITH new AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index) AS rn
                 FROM article_docs WHERE _id IS NOT NULL) x
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = x._id)),
people AS (
  SELECT _id, i AS pos, byline.person[i].firstname AS firstname, byline.person[i].middlename AS middlename,
         byline.person[i].lastname AS lastname, byline.person[i].rank AS rank
  FROM (SELECT *, unnest(range(1, len(byline.person) + 1)) AS i FROM new WHERE len(byline.person) > 0)),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id, firstname, middlename, lastname ORDER BY pos) AS k
                 FROM people) WHERE k = 1),
stored AS (SELECT firstname, middlename, lastname, min(authorid) AS authorid FROM wh_author GROUP BY ALL)
SELECT f._id AS articleid, f.firstname, f.middlename, f.lastname,
       coalesce(s.authorid, sha256(to_json([f.firstname, f.middlename, f.lastname])::VARCHAR)) AS authorid,
       f.rank AS ranking
FROM firsts f LEFT JOIN stored s ON s.firstname IS NOT DISTINCT FROM f.firstname
  AND s.middlename IS NOT DISTINCT FROM f.middlename AND s.lastname IS NOT DISTINCT FROM f.lastname
