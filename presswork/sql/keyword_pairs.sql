-- Keyword pairs that share an article, with their lift over chance.
WITH u AS (
  SELECT DISTINCT l.article_id, k.keyword_name AS n, k.keyword_value AS v
  FROM wh_article_keyword l JOIN wh_keyword k USING (keyword_id)
  WHERE k.keyword_name IS NOT NULL AND k.keyword_value IS NOT NULL),
c AS (SELECT n, v, count(*) AS articles FROM u GROUP BY n, v),
p AS (SELECT a.n AS name_a, a.v AS value_a, b.n AS name_b, b.v AS value_b, count(*) AS articles
      FROM u a JOIN u b ON a.article_id = b.article_id AND (a.n, a.v) < (b.n, b.v) GROUP BY ALL)
SELECT p.*, p.articles::DOUBLE * (SELECT count(DISTINCT article_id) FROM u) / (ca.articles * cb.articles) AS lift
FROM p JOIN c ca ON ca.n = name_a AND ca.v = value_a JOIN c cb ON cb.n = name_b AND cb.v = value_b
