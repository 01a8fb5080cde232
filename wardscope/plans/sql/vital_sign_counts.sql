-- Measured values per item label of the vital-sign category, per anchor admission.
WITH matching AS (
    SELECT subject_id, hadm_id, startdate FROM prescriptions
    WHERE contains(drug, 'Simvastatin')
), anchors AS (
    SELECT subject_id, hadm_id FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id
                                     ORDER BY startdate DESC NULLS FIRST, hadm_id DESC) AS rn
        FROM matching) WHERE rn = 1
)
SELECT n.subject_id, n.hadm_id, i.label, count(c.valuenum) AS unique_measures
FROM anchors n JOIN chartevents c ON c.hadm_id = n.hadm_id
JOIN d_items i ON i.itemid = c.itemid
WHERE i.category = 'Routine Vital Signs'
GROUP BY n.subject_id, n.hadm_id, i.label
