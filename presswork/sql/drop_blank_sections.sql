-- Section rows except those whose three names are all ''.
SELECT * FROM wh_section
WHERE NOT coalesce(section_name = '' AND subsection_name = '' AND news_desk = '', false)
