-- Saved documents with NULL text fields and headline fields replaced by ''.
SELECT payload_id, doc_index, _id, word_count,
       coalesce(abstract, '') AS abstract, coalesce(web_url, '') AS web_url, coalesce(snippet, '') AS snippet,
       coalesce(lead_paragraph, '') AS lead_paragraph, coalesce(source, '') AS source, coalesce(uri, '') AS uri,
       coalesce(document_type, '') AS document_type, coalesce(type_of_material, '') AS type_of_material,
       coalesce(print_section, '') AS print_section, coalesce(print_page, '') AS print_page,
       coalesce(section_name, '') AS section_name, coalesce(subsection_name, '') AS subsection_name,
       coalesce(news_desk, '') AS news_desk, coalesce(pub_date, '') AS pub_date,
       coalesce(headline.main, '') AS main, coalesce(headline.kicker, '') AS kicker,
       coalesce(headline.content_kicker, '') AS content_kicker, coalesce(headline.print_headline, '') AS print_headline,
       coalesce(headline.name, '') AS name, coalesce(headline.seo, '') AS seo, coalesce(headline.sub, '') AS sub
FROM (SELECT DISTINCT * FROM article_docs) WHERE _id IS NOT NULL
