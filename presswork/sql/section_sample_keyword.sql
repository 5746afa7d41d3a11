-- The smallest keyword value per section name.
SELECT s.section_name, min(k.keyword_value) AS keyword_names
FROM wh_section s
JOIN wh_fact_article f ON s.section_id = f.section_id
JOIN wh_article_keyword ak ON f.article_id = ak.article_id
JOIN wh_keyword k ON ak.keyword_id = k.keyword_id
GROUP BY 1
