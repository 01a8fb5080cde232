-- Measured vital signs within 0 to 65 hours, with their plot panel.
WITH matching AS (
    SELECT subject_id, hadm_id, startdate FROM prescriptions
    WHERE contains(drug, 'Simvastatin')
), anchors AS (
    SELECT subject_id, hadm_id FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id
                                     ORDER BY startdate DESC NULLS FIRST, hadm_id DESC) AS rn
        FROM matching) WHERE rn = 1
)

, vitals AS (
    SELECT n.subject_id, n.hadm_id, c.charttime, c.valuenum, c.itemid, i.label
    FROM anchors n JOIN chartevents c ON c.hadm_id = n.hadm_id
    JOIN d_items i ON i.itemid = c.itemid
    WHERE c.itemid IN (220045, 220050, 220051, 220179, 220180, 220210, 220277, 223761)
), timeline AS (
    SELECT *, (epoch_us(charttime) - epoch_us(min(charttime) OVER (PARTITION BY hadm_id)))
              / 3600000000.0 AS hours_since_admission
    FROM vitals
)
SELECT *, CASE WHEN itemid = 220045 THEN 'Heart Rate'
               WHEN itemid IN (220050, 220051, 220179, 220180) THEN 'Blood Pressure'
               WHEN itemid = 220277 THEN 'Oxygen Saturation'
               WHEN itemid = 223761 THEN 'Temperature'
               WHEN itemid = 220210 THEN 'Respiratory Rate' END AS panel
FROM timeline
WHERE valuenum IS NOT NULL AND hours_since_admission BETWEEN 0 AND 65
  AND itemid IN (220045, 220050, 220051, 220179, 220180, 220277, 223761, 220210)
