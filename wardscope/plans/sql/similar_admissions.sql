-- The ten admissions of other patients that share most diagnosis codes with patient 3's anchor.
WITH anchor AS (
    SELECT hadm_id FROM prescriptions WHERE subject_id = 3 AND contains(drug, 'Simvastatin')
    ORDER BY startdate DESC NULLS FIRST, hadm_id DESC LIMIT 1),
codes AS (SELECT DISTINCT hadm_id, icd9_code FROM diagnoses_icd WHERE icd9_code IS NOT NULL),
base AS (SELECT icd9_code FROM codes SEMI JOIN anchor USING (hadm_id)),
counted AS (
    SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, count(b.icd9_code) AS n_shared,
           count(b.icd9_code)::DOUBLE / (count(*) + (SELECT count(*) FROM base) - count(b.icd9_code)) AS similarity
    FROM admissions a JOIN codes c USING (hadm_id) LEFT JOIN base b USING (icd9_code)
    WHERE a.subject_id <> 3
    GROUP BY ALL HAVING count(b.icd9_code) > 0),
icu AS (
    SELECT hadm_id, sum(epoch_us(outtime) - epoch_us(intime)) / 86400000000.0 AS icu_days
    FROM icustays GROUP BY hadm_id)
SELECT row_number() OVER (ORDER BY similarity DESC, hadm_id)::INT AS rank, subject_id, hadm_id, n_shared, similarity,
       (epoch_us(dischtime) - epoch_us(admittime)) / 86400000000.0 AS hospital_days, icu_days
FROM counted LEFT JOIN icu USING (hadm_id)
QUALIFY rank <= 10
