-- Hospital-stay summaries rounded to 2 decimals, halves to even.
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

, summary AS (
    SELECT gender, icu_death,
           min(hospital_days) AS min_hospital_visit_length,
           quantile_cont(hospital_days, 0.25) AS q1_hospital_visit_length,
           quantile_cont(hospital_days, 0.5) AS median_hospital_visit_length,
           quantile_cont(hospital_days, 0.75) AS q3_hospital_visit_length,
           max(hospital_days) AS max_hospital_visit_length,
           min(icu_days) AS min_icu_visit_length,
           quantile_cont(icu_days, 0.25) AS q1_icu_visit_length,
           quantile_cont(icu_days, 0.5) AS median_icu_visit_length,
           quantile_cont(icu_days, 0.75) AS q3_icu_visit_length,
           max(icu_days) AS max_icu_visit_length
    FROM visits GROUP BY gender, icu_death
)
SELECT gender, icu_death,
       CAST(round_even(CAST(min_hospital_visit_length AS DECIMAL(28, 12)), 2) AS DOUBLE) AS min_hospital_visit_length,
       CAST(round_even(CAST(q1_hospital_visit_length AS DECIMAL(28, 12)), 2) AS DOUBLE) AS q1_hospital_visit_length,
       CAST(round_even(CAST(median_hospital_visit_length AS DECIMAL(28, 12)), 2) AS DOUBLE) AS median_hospital_visit_length,
       CAST(round_even(CAST(q3_hospital_visit_length AS DECIMAL(28, 12)), 2) AS DOUBLE) AS q3_hospital_visit_length
       , CAST(round_even(CAST(max_hospital_visit_length AS DECIMAL(28, 12)), 2) AS DOUBLE) AS max_hospital_visit_length
FROM summary
