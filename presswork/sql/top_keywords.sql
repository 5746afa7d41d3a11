-- Top five values per keyword name by keyword rows, ties kept.
SELECT keyword_name, keyword_value FROM (
  SELECT keyword_name, keyword_value, rank() OVER (PARTITION BY keyword_name ORDER BY count(*) DESC) AS r
  FROM wh_keyword GROUP BY keyword_name, keyword_value
) WHERE r <= 5
