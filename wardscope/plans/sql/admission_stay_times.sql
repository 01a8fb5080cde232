-- Hospital days and summed closed ICU stay days of anchor admissions with ICU stays.
WITH matching AS (
    SELECT subject_id, hadm_id, startdate FROM prescriptions
    WHERE contains(drug, 'Simvastatin')
), anchors AS (
    SELECT subject_id, hadm_id FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id
                                     ORDER BY startdate DESC NULLS FIRST, hadm_id DESC) AS rn
        FROM matching) WHERE rn = 1
)
, icu AS (
    SELECT hadm_id, sum(epoch_us(outtime) - epoch_us(intime)) AS micros
    FROM icustays GROUP BY hadm_id
)
SELECT n.subject_id, n.hadm_id,
       (epoch_us(a.dischtime) - epoch_us(a.admittime)) / 86400000000.0 AS exact_los_in_hospital_days,
       CAST(icu.micros AS DOUBLE) / 86400000000.0 AS exact_los_in_icu_days
FROM anchors n JOIN admissions a ON a.hadm_id = n.hadm_id JOIN icu ON icu.hadm_id = n.hadm_id
