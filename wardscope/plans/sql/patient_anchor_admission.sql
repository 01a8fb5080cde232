-- The anchor admission of patient 3.
WITH matching AS (
    SELECT subject_id, hadm_id, startdate FROM prescriptions
    WHERE subject_id = 3 AND contains(drug, 'Simvastatin')
)
SELECT subject_id, hadm_id FROM matching
ORDER BY startdate DESC NULLS FIRST, hadm_id DESC
LIMIT 1
