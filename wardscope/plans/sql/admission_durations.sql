-- Hospital days, ICU stay count and summed closed ICU stay days of every admission.
SELECT a.subject_id, a.hadm_id,
       (epoch_us(a.dischtime) - epoch_us(a.admittime)) / 86400000000.0 AS hospital_days,
       count(i.icustay_id) AS n_stays,
       CAST(sum(epoch_us(i.outtime) - epoch_us(i.intime)) AS DOUBLE) / 86400000000.0 AS icu_days
FROM admissions a LEFT JOIN icustays i ON i.hadm_id = a.hadm_id
GROUP BY a.subject_id, a.hadm_id, a.admittime, a.dischtime
