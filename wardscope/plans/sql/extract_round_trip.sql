-- The ICU death case list, as read back from its CSV extract.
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
SELECT s.subject_id, s.first_careunit, s.gender,
       CAST(year(s.admittime) - year(s.dob)
            - CASE WHEN strftime(s.admittime, '%m%d%H%M%S%f') < strftime(s.dob, '%m%d%H%M%S%f')
                   THEN 1 ELSE 0 END AS INTEGER) AS age,
       s.los AS total_days_in_icu,
       string_agg(c.long_title || ' (' || d.icd9_code || ')', ', '
                  ORDER BY d.seq_num, d.icd9_code) AS icd9_diagnoses_and_codes
FROM stays s JOIN diagnoses_icd d ON d.hadm_id = s.hadm_id
JOIN d_icd_diagnoses c ON c.icd9_code = d.icd9_code
WHERE s.died AND d.seq_num <= 3
GROUP BY 1, 2, 3, 4, 5
