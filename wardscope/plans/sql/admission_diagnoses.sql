-- Titled diagnoses of each anchor admission.
WITH matching AS (
    SELECT subject_id, hadm_id, startdate FROM prescriptions
    WHERE contains(drug, 'Simvastatin')
), anchors AS (
    SELECT subject_id, hadm_id FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id
                                     ORDER BY startdate DESC NULLS FIRST, hadm_id DESC) AS rn
        FROM matching) WHERE rn = 1
)
SELECT n.subject_id, n.hadm_id, d.seq_num, d.icd9_code, c.long_title
FROM anchors n JOIN diagnoses_icd d ON d.hadm_id = n.hadm_id
JOIN d_icd_diagnoses c ON c.icd9_code = d.icd9_code
