-- Sections, authors and keywords of the articles that daily polls add, matched without case, accents and trailing spaces.
WITH new AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at, payload_id, doc_index) AS rn
                 FROM article_docs WHERE _id IS NOT NULL AND payload_id LIKE 'daily/%') x
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wh_article a WHERE a._id = x._id)),
people AS (SELECT *, unnest(byline.person) AS p, generate_subscripts(byline.person, 1) AS pos FROM new),
words AS (SELECT *, unnest(keywords) AS k, generate_subscripts(keywords, 1) AS pos FROM new),
used AS (
  SELECT 'section' AS kind, [section_name, subsection_name, news_desk] AS names, _id, fetched_at, payload_id, doc_index, 0 AS pos
  FROM new
  UNION ALL SELECT 'author', [coalesce(p.firstname, ''), coalesce(p.middlename, ''), coalesce(p.lastname, '')],
         _id, fetched_at, payload_id, doc_index, pos FROM people
  UNION ALL SELECT 'keyword', [coalesce(k.name, ''), coalesce(k.value, ''), k.rank::VARCHAR, coalesce(k.major, '')],
         _id, fetched_at, payload_id, doc_index, pos FROM words),
stored AS (
  SELECT 'section' AS kind, [section_name, subsection_name, news_desk] AS names FROM wh_section
  UNION ALL SELECT 'author', [coalesce(firstname, ''), coalesce(middlename, ''), coalesce(lastname, '')] FROM wh_author
  UNION ALL SELECT 'keyword', [coalesce(keyword_name, ''), coalesce(keyword_value, ''), keyword_rank::VARCHAR,
         coalesce(major, '')] FROM wh_keyword),
known AS (SELECT DISTINCT kind, to_json(list_transform(names, lambda x: rtrim(strip_accents(lower(x)), ' ')))::VARCHAR AS same
          FROM stored),
grouped AS (
  SELECT kind, to_json(list_transform(names, lambda x: rtrim(strip_accents(lower(x)), ' ')))::VARCHAR AS same,
         arg_min(names, {'a': fetched_at, 'b': payload_id, 'c': doc_index, 'd': pos}) AS names,
         count(DISTINCT _id)::BIGINT AS articles
  FROM used GROUP BY ALL)
SELECT g.kind, g.names, k.same IS NULL AS is_new, g.articles
FROM grouped g LEFT JOIN known k ON k.kind = g.kind AND k.same = g.same
