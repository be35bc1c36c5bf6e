-- Target after merging every load batch: per visit the latest loaded row, raw values.
SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC) = 1
