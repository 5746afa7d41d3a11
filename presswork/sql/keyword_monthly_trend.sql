-- Uses per UTC publication month of each keyword name's top five values by uses (ties kept).
WITH uses AS (
  SELECT k.keyword_name, k.keyword_value, strftime(a.pub_date AT TIME ZONE 'UTC', '%Y-%m') AS publication_month,
         count(*)::BIGINT AS uses
  FROM wh_article_keyword ak JOIN wh_keyword k ON ak.keyword_id = k.keyword_id
  JOIN wh_article a ON ak.article_id = a._id
  GROUP BY 1, 2, 3),
top AS (
  SELECT keyword_name, keyword_value FROM (
    SELECT keyword_name, keyword_value, rank() OVER (PARTITION BY keyword_name ORDER BY sum(uses) DESC) AS r
    FROM uses GROUP BY 1, 2) WHERE r <= 5)
SELECT u.* FROM uses u
WHERE EXISTS (SELECT 1 FROM top t WHERE t.keyword_name IS NOT DISTINCT FROM u.keyword_name
                                    AND t.keyword_value IS NOT DISTINCT FROM u.keyword_value)
