-- Author resolution with names compared lower-cased, without accents and trailing spaces.
WITH new AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index) AS rn
                 FROM article_docs WHERE _id IS NOT NULL) x
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = x._id)),
people AS (
  SELECT fetched_at, payload_id, doc_index, i AS pos, byline.person[i].firstname AS firstname,
         byline.person[i].middlename AS middlename, byline.person[i].lastname AS lastname
  FROM (SELECT *, unnest(range(1, len(byline.person) + 1)) AS i FROM new WHERE len(byline.person) > 0)),
folded AS (
  SELECT *, rtrim(strip_accents(lower(firstname)), ' ') AS k1, rtrim(strip_accents(lower(middlename)), ' ') AS k2,
         rtrim(strip_accents(lower(lastname)), ' ') AS k3 FROM people),
groups AS (
  SELECT k1, k2, k3, count(DISTINCT {'f': firstname, 'm': middlename, 'l': lastname})::BIGINT AS variants,
         arg_min({'f': firstname, 'm': middlename, 'l': lastname},
                 {'a': fetched_at, 'b': payload_id, 'c': doc_index, 'd': pos}) AS first_names
  FROM folded GROUP BY k1, k2, k3),
stored AS (
  SELECT rtrim(strip_accents(lower(firstname)), ' ') AS k1, rtrim(strip_accents(lower(middlename)), ' ') AS k2,
         rtrim(strip_accents(lower(lastname)), ' ') AS k3, min(authorid) AS authorid
  FROM wh_author GROUP BY 1, 2, 3)
SELECT g.first_names.f AS firstname, g.first_names.m AS middlename, g.first_names.l AS lastname,
       coalesce(s.authorid, sha256(to_json([g.k1, g.k2, g.k3])::VARCHAR)) AS authorid,
       s.authorid IS NULL AS is_new, g.variants
FROM groups g LEFT JOIN stored s ON s.k1 IS NOT DISTINCT FROM g.k1 AND s.k2 IS NOT DISTINCT FROM g.k2
  AND s.k3 IS NOT DISTINCT FROM g.k3
