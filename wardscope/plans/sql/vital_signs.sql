-- Labelled vital-sign measurements of each anchor admission.
WITH matching AS (
    SELECT subject_id, hadm_id, startdate FROM prescriptions
    WHERE contains(drug, 'Simvastatin')
), anchors AS (
    SELECT subject_id, hadm_id FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id
                                     ORDER BY startdate DESC NULLS FIRST, hadm_id DESC) AS rn
        FROM matching) WHERE rn = 1
)
SELECT n.subject_id, n.hadm_id, c.charttime, c.valuenum, c.itemid, i.label
FROM anchors n JOIN chartevents c ON c.hadm_id = n.hadm_id
JOIN d_items i ON i.itemid = c.itemid
WHERE c.itemid IN (220045, 220050, 220051, 220179, 220180, 220210, 220277, 223761)
