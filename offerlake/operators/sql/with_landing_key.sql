SELECT search_id, source, run_at::DATE - 1 AS dt, source || '/offres_' || dt || '.json' AS object_name FROM searches
