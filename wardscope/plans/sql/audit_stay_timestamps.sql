-- Admission and ICU times of every stay of admissions failing the length audit.
WITH aged AS (
    SELECT a.hadm_id, a.subject_id, a.admittime, a.dischtime, p.gender, p.dob, p.dod
    FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
    WHERE year(a.admittime) - year(p.dob)
          - CASE WHEN strftime(a.admittime, '%m%d%H%M%S%f') < strftime(p.dob, '%m%d%H%M%S%f')
                 THEN 1 ELSE 0 END BETWEEN 60 AND 65
      AND a.hadm_id IN (SELECT hadm_id FROM diagnoses_icd WHERE starts_with(icd9_code, 'V450'))
), stays AS (
    SELECT aged.*, i.icustay_id, i.first_careunit, i.intime, i.outtime, i.los,
           coalesce(aged.dod BETWEEN i.intime - INTERVAL 6 HOUR AND i.outtime + INTERVAL 6 HOUR,
                    false) AS died
    FROM aged JOIN icustays i ON i.hadm_id = aged.hadm_id
)

, visits AS (
    SELECT subject_id, hadm_id, gender, bool_or(died) AS icu_death,
           (epoch_us(dischtime) - epoch_us(admittime)) / 86400000000.0 AS hospital_days,
           CAST(sum(epoch_us(outtime) - epoch_us(intime)) AS DOUBLE) / 86400000000.0 AS icu_days
    FROM stays GROUP BY subject_id, hadm_id, gender, admittime, dischtime
)
SELECT v.subject_id, v.hadm_id, i.icustay_id, a.admittime, a.dischtime, i.intime, i.outtime
FROM visits v JOIN admissions a ON a.hadm_id = v.hadm_id JOIN icustays i ON i.hadm_id = v.hadm_id
WHERE v.icu_days > v.hospital_days
