-- One report row per anchor listing its titled diagnoses and its distinct drugs.
WITH matching AS (
    SELECT subject_id, hadm_id, startdate FROM prescriptions
    WHERE contains(drug, 'Simvastatin')
), anchors AS (
    SELECT subject_id, hadm_id FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id
                                     ORDER BY startdate DESC NULLS FIRST, hadm_id DESC) AS rn
        FROM matching) WHERE rn = 1
)

, diags AS (
    SELECT d.hadm_id,
           string_agg(c.long_title || ' (' || d.icd9_code || ')', ' | '
                      ORDER BY d.seq_num NULLS LAST, d.icd9_code) AS all_diagnoses
    FROM diagnoses_icd d JOIN d_icd_diagnoses c ON c.icd9_code = d.icd9_code
    GROUP BY d.hadm_id
), drugs AS (
    SELECT hadm_id, string_agg(drug, ' | ' ORDER BY drug) AS all_drugs
    FROM (SELECT DISTINCT hadm_id, drug FROM prescriptions WHERE drug IS NOT NULL)
    GROUP BY hadm_id
), lists AS (
    SELECT n.subject_id, n.hadm_id, coalesce(x.all_diagnoses, '') AS all_diagnoses,
           coalesce(y.all_drugs, '') AS all_drugs
    FROM anchors n LEFT JOIN diags x ON x.hadm_id = n.hadm_id LEFT JOIN drugs y ON y.hadm_id = n.hadm_id
)
SELECT * FROM lists
