-- Ward movements with a ward id of each anchor admission.
WITH matching AS (
    SELECT subject_id, hadm_id, startdate FROM prescriptions
    WHERE contains(drug, 'Simvastatin')
), anchors AS (
    SELECT subject_id, hadm_id FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id
                                     ORDER BY startdate DESC NULLS FIRST, hadm_id DESC) AS rn
        FROM matching) WHERE rn = 1
)
SELECT n.subject_id, n.hadm_id, t.curr_careunit, t.curr_wardid
FROM anchors n JOIN transfers t ON t.hadm_id = n.hadm_id
WHERE t.curr_wardid IS NOT NULL
