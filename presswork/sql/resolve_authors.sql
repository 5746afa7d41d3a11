-- One author id per distinct name triple among the people of new articles; new ids hash the triple.
WITH new AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index) AS rn
                 FROM article_docs WHERE _id IS NOT NULL) x
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = x._id)),
people AS (
  SELECT DISTINCT byline.person[i].firstname AS firstname, byline.person[i].middlename AS middlename,
         byline.person[i].lastname AS lastname
  FROM (SELECT *, unnest(range(1, len(byline.person) + 1)) AS i FROM new WHERE len(byline.person) > 0)),
stored AS (SELECT firstname, middlename, lastname, min(authorid) AS authorid FROM wh_author GROUP BY ALL)
SELECT p.firstname, p.middlename, p.lastname,
       coalesce(s.authorid, sha256(to_json([p.firstname, p.middlename, p.lastname])::VARCHAR)) AS authorid,
       s.authorid IS NULL AS is_new
FROM people p LEFT JOIN stored s ON s.firstname IS NOT DISTINCT FROM p.firstname
  AND s.middlename IS NOT DISTINCT FROM p.middlename AND s.lastname IS NOT DISTINCT FROM p.lastname
