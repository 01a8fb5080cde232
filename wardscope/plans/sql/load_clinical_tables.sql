-- Rows of each clinical table.
SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'admissions', count(*) FROM admissions
UNION ALL SELECT 'icustays', count(*) FROM icustays
UNION ALL SELECT 'transfers', count(*) FROM transfers
UNION ALL SELECT 'diagnoses_icd', count(*) FROM diagnoses_icd
UNION ALL SELECT 'd_icd_diagnoses', count(*) FROM d_icd_diagnoses
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
UNION ALL SELECT 'chartevents', count(*) FROM chartevents
UNION ALL SELECT 'd_items', count(*) FROM d_items
