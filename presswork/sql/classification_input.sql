-- Classifier rows: per section name, joined rows numbered 500 or later by abstract, then article id.
SELECT abstract, section_name, lead_paragraph, news_desk FROM (
  SELECT a.abstract, s.section_name, a.lead_paragraph, s.news_desk,
         row_number() OVER (PARTITION BY s.section_name ORDER BY a.abstract ASC NULLS LAST, a._id ASC) AS rn
  FROM wh_section s
  JOIN wh_fact_article f ON s.section_id = f.section_id
  JOIN wh_article a ON f.article_id = a._id
) WHERE rn >= 500
