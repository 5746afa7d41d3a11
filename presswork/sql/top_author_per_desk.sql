-- The author (by first and last name) with most article rows on each non-NULL desk.
SELECT news_desk, firstname, lastname, num_articles FROM (
  SELECT s.news_desk, a.firstname, a.lastname, count(*)::BIGINT AS num_articles,
         row_number() OVER (PARTITION BY s.news_desk
                            ORDER BY count(*) DESC, a.lastname ASC NULLS LAST, a.firstname ASC NULLS LAST) AS rn
  FROM wh_section s
  JOIN wh_fact_article f ON s.section_id = f.section_id
  JOIN wh_article_author aa ON f.article_id = aa.articleid
  JOIN wh_author a ON aa.authorid = a.authorid
  WHERE s.news_desk IS NOT NULL
  GROUP BY s.news_desk, a.firstname, a.lastname
) WHERE rn = 1
ORDER BY num_articles DESC
