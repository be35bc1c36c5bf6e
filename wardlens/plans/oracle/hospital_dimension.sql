-- Site dimension with trimmed names, a lower-case matching key and filled archetype.
SELECT hospital_id, regexp_replace(hospital_name, '^\s+|\s+$', '', 'g') AS hospital_name,
  lower(regexp_replace(hospital_name, '^\s+|\s+$', '', 'g')) AS name_key,
  COALESCE(archetype, 'Unknown') AS archetype, region, beds
FROM hospital
