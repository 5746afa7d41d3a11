-- Articles and mean word count per author id, shown by first and last name.
SELECT a.firstname, a.lastname, count(*)::BIGINT AS num_articles, avg(r.word_count)::DOUBLE AS avg_word_count
FROM wh_author a
JOIN wh_article_author aa ON a.authorid = aa.authorid
JOIN wh_article r ON aa.articleid = r._id
GROUP BY a.authorid, a.firstname, a.lastname
