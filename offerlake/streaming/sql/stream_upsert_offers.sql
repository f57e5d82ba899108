-- uses: current_offers
SELECT offer_id, record_id, source, updated_at, title, contract_type FROM current_offers
