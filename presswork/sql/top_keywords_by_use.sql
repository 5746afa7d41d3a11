-- Top five values per keyword name by article links, ties kept.
SELECT keyword_name, keyword_value, uses FROM (
  SELECT k.keyword_name, k.keyword_value, count(*)::BIGINT AS uses,
         rank() OVER (PARTITION BY k.keyword_name ORDER BY count(*) DESC) AS r
  FROM wh_article_keyword ak JOIN wh_keyword k ON ak.keyword_id = k.keyword_id
  GROUP BY k.keyword_name, k.keyword_value
) WHERE r <= 5
