-- Sections, authors and keywords by name as compared without case, accents and trailing spaces, with their articles.
WITH held AS (
  SELECT 'section' AS kind, section_id::VARCHAR AS id, [section_name, subsection_name, news_desk] AS parts FROM wh_section
  UNION ALL SELECT 'author', authorid, [firstname, middlename, lastname] FROM wh_author
  UNION ALL SELECT 'keyword', keyword_id::VARCHAR, [keyword_name, keyword_value] FROM wh_keyword),
named AS (SELECT *, list_transform(parts, lambda x: rtrim(strip_accents(lower(coalesce(x, ''))), ' ')) AS names FROM held),
links AS (
  SELECT 'section' AS kind, section_id::VARCHAR AS id, article_id AS article FROM wh_fact_article
  UNION ALL SELECT 'author', authorid, articleid FROM wh_article_author
  UNION ALL SELECT 'keyword', keyword_id::VARCHAR, article_id FROM wh_article_keyword),
used AS (
  SELECT n.kind, n.names, count(DISTINCT l.article) AS articles
  FROM (SELECT DISTINCT kind, names, id FROM named) n JOIN links l ON l.kind = n.kind AND l.id = n.id GROUP BY ALL)
SELECT n.kind, n.names, count(DISTINCT n.id)::BIGINT AS old_ids, count(DISTINCT n.parts)::BIGINT AS spellings,
       coalesce(any_value(u.articles), 0)::BIGINT AS articles
FROM named n LEFT JOIN used u ON u.kind = n.kind AND u.names = n.names
GROUP BY n.kind, n.names
