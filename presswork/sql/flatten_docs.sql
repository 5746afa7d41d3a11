-- Saved documents with struct fields as parent_field columns; lists kept.
SELECT payload_id, doc_index, fetched_at, _id, abstract, web_url, snippet, lead_paragraph, source, uri, document_type,
       type_of_material, print_section, print_page, section_name, subsection_name, news_desk, pub_date, word_count,
       headline.main AS headline_main, headline.kicker AS headline_kicker, headline.content_kicker AS headline_content_kicker,
       headline.print_headline AS headline_print_headline, headline.name AS headline_name, headline.seo AS headline_seo,
       headline.sub AS headline_sub, byline.original AS byline_original, byline.organization AS byline_organization,
       byline.person AS byline_person, keywords
FROM article_docs
