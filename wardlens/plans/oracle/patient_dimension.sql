-- Patient dimension with harmonised sex and a chronic flag.
SELECT patient_id, birth_date,
  CASE WHEN lower(trim(sex)) IN ('f', 'female') THEN 'F' WHEN lower(trim(sex)) IN ('m', 'male') THEN 'M'
       WHEN lower(trim(sex)) = 'u' THEN 'U' END AS sex,
  postcode_district, chronic_condition,
  COALESCE(regexp_replace(chronic_condition, '^\s+|\s+$', '', 'g') <> '', FALSE) AS has_chronic_condition,
  home_hospital_id
FROM patients
