-- Mean unit days per care unit and overall for everyone, cohort, exposed and unexposed.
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

, everyone AS (
    SELECT curr_careunit, avg(unit_days) AS mean_icustay_per_admission FROM unit_time
    GROUP BY ROLLUP (curr_careunit)
), cd AS (
    SELECT curr_careunit, avg(unit_days) AS cd_and_age_avg_icustay_per_admission FROM exposure
    GROUP BY ROLLUP (curr_careunit)
), yes AS (
    SELECT curr_careunit, avg(unit_days) AS simvastatin_avg_icustay_per_admission
    FROM exposure WHERE exposed GROUP BY ROLLUP (curr_careunit)
), no AS (
    SELECT curr_careunit, avg(unit_days) AS no_simvastatin_avg_icustay_per_admission
    FROM exposure WHERE NOT exposed GROUP BY ROLLUP (curr_careunit)
), comparison AS (
    SELECT coalesce(e.curr_careunit, 'All ICUs') AS curr_careunit, e.mean_icustay_per_admission,
           cd.cd_and_age_avg_icustay_per_admission, yes.simvastatin_avg_icustay_per_admission,
           no.no_simvastatin_avg_icustay_per_admission
    FROM everyone e
    LEFT JOIN cd ON cd.curr_careunit IS NOT DISTINCT FROM e.curr_careunit
    LEFT JOIN yes ON yes.curr_careunit IS NOT DISTINCT FROM e.curr_careunit
    LEFT JOIN no ON no.curr_careunit IS NOT DISTINCT FROM e.curr_careunit
)
SELECT * FROM comparison
