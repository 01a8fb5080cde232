-- Rows breaking each consistency rule of the clinical tables.
SELECT 'discharge_before_admit' AS rule, count(*) AS n_rows FROM admissions WHERE dischtime < admittime
UNION ALL SELECT 'open_admission', count(*) FROM admissions WHERE dischtime IS NULL
UNION ALL SELECT 'open_icu_stay', count(*) FROM icustays WHERE outtime IS NULL
UNION ALL SELECT 'unknown_diagnosis_code', count(*) FROM diagnoses_icd
    WHERE icd9_code IS NOT NULL AND icd9_code NOT IN (SELECT icd9_code FROM d_icd_diagnoses)
UNION ALL SELECT 'unknown_item', count(*) FROM chartevents
    WHERE itemid NOT IN (SELECT itemid FROM d_items)
UNION ALL SELECT 'repeated_transfer_row', (SELECT count(*) FROM transfers)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers))
UNION ALL SELECT 'repeated_diagnosis_row', (SELECT count(*) FROM diagnoses_icd)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnoses_icd))
UNION ALL SELECT 'repeated_chart_row', (SELECT count(*) FROM chartevents)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents))
