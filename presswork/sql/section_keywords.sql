-- Distinct keyword values per section name, sorted.
SELECT s.section_name,
       coalesce(list_sort(list(DISTINCT k.keyword_value) FILTER (WHERE k.keyword_value IS NOT NULL)), []) AS keyword_names
FROM wh_section s
JOIN wh_fact_article f ON s.section_id = f.section_id
JOIN wh_article_keyword ak ON f.article_id = ak.article_id
JOIN wh_keyword k ON ak.keyword_id = k.keyword_id
GROUP BY 1
