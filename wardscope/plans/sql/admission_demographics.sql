-- Gender, age in days over 365 and social details of each anchor admission.
WITH matching AS (
    SELECT subject_id, hadm_id, startdate FROM prescriptions
    WHERE contains(drug, 'Simvastatin')
), anchors AS (
    SELECT subject_id, hadm_id FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id
                                     ORDER BY startdate DESC NULLS FIRST, hadm_id DESC) AS rn
        FROM matching) WHERE rn = 1
)
SELECT n.subject_id, n.hadm_id, p.gender,
       CAST(trunc(date_diff('day', CAST(p.dob AS DATE), CAST(a.admittime AS DATE)) / 365) AS INTEGER)
           AS admission_age_years,
       a.language, a.religion, a.marital_status, a.ethnicity
FROM anchors n
JOIN admissions a ON a.hadm_id = n.hadm_id AND a.subject_id = n.subject_id
JOIN patients p ON p.subject_id = n.subject_id
