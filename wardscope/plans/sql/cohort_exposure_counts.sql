-- Per care unit, exposed and unexposed cohort unit stays and distinct admissions.
WITH unit_time AS (
    SELECT hadm_id, curr_careunit,
           CAST(sum(epoch_us(outtime) - epoch_us(intime)) AS DOUBLE) / 86400000000.0 AS unit_days
    FROM transfers
    WHERE curr_careunit IS NOT NULL AND NOT contains(curr_careunit, 'NWARD')
    GROUP BY hadm_id, curr_careunit
)

, cohort AS (
    SELECT a.hadm_id, a.subject_id
    FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
    WHERE year(a.admittime) - year(p.dob)
          - CASE WHEN strftime(a.admittime, '%m%d%H%M%S%f') < strftime(p.dob, '%m%d%H%M%S%f')
                 THEN 1 ELSE 0 END BETWEEN 60 AND 65
      AND a.hadm_id IN (SELECT hadm_id FROM diagnoses_icd WHERE starts_with(icd9_code, 'V450'))
), exposure AS (
    SELECT c.subject_id, u.hadm_id, u.curr_careunit, u.unit_days,
           u.hadm_id IN (SELECT hadm_id FROM prescriptions WHERE contains(drug, 'Simvastatin'))
               AS exposed
    FROM unit_time u JOIN cohort c ON c.hadm_id = u.hadm_id
)
SELECT curr_careunit, count(*) FILTER (WHERE exposed) AS n_exposed,
       count(*) FILTER (WHERE NOT exposed) AS n_unexposed, count(DISTINCT hadm_id) AS n_admissions
FROM exposure GROUP BY curr_careunit
