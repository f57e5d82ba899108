-- uses: planned_pages
SELECT search_id, page_no,
       'query=' || replace(replace(replace(url_encode(keyword), '%20', '+'), '%2A', '*'), '~', '%7E')
           || '&hitsPerPage=30&page=' || page_no
           || '&filters=published_at_timestamp>=' || epoch(dt)::BIGINT
           || ' AND published_at_timestamp<=' || (epoch(dt)::BIGINT + 86399) || ' AND offices.country_code:FR'
               AS params,
       '{"requests":[{"indexName":"offers_fr","params":"' || params || '"}]}' AS request_body
FROM planned_pages
WHERE source = 'paged'
