-- uses: classified_calls
SELECT response_id, search_id, page_no, outcome, n_offers, total FROM classified_calls
