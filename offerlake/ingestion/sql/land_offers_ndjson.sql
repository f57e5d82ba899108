SELECT source, received_at::DATE AS dt, row_number() OVER (PARTITION BY source, dt ORDER BY record_id) AS line_no,
       record_id, title, len(offices)::INT AS n_offices,
       to_json(struct_pack(record_id, offer_id, title, description, published_at_timestamp, offices, skills))::VARCHAR
           AS payload
FROM offers
