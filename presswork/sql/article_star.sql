-- Fact rows joined to their article and section.
SELECT f.article_id, f.section_id, s.section_name, s.subsection_name, s.news_desk,
       a.pub_date, a.word_count, a.type_of_material, a.abstract
FROM wh_fact_article f
JOIN wh_article a ON f.article_id = a._id
JOIN wh_section s ON f.section_id = s.section_id
