-- Admissions with cardiac-device codes and how many such code rows.
SELECT a.subject_id, a.hadm_id, count(*) AS n_codes
FROM admissions a JOIN diagnoses_icd d ON d.hadm_id = a.hadm_id
WHERE starts_with(d.icd9_code, 'V450')
GROUP BY a.subject_id, a.hadm_id
