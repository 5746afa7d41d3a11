-- Bulk articles without blank and header rows, snippet and word count swapped back, fields typed.
SELECT try_cast(article_id AS BIGINT) AS article_id, _id, try_cast(section_id AS BIGINT) AS section_id,
       word_count AS snippet,
       CASE WHEN regexp_full_match(snippet, '[0-9]+(\.0)?') THEN try_cast(regexp_extract(snippet, '^([0-9]+)', 1) AS INTEGER) END AS word_count,
       try_strptime(substr(pub_date, 1, 19), '%Y-%m-%dT%H:%M:%S')::DATE AS pub_date,
       web_url, print_section, uri, source, document_type, type_of_material, lead_paragraph, abstract, print_page
FROM import_article
WHERE _id <> '' AND NOT (lead_paragraph = 'lead_paragraph' AND web_url = 'web_url')
