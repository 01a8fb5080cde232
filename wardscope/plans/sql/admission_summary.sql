-- One report row per anchor with demographics, rounded stay times and ward list.
WITH matching AS (
    SELECT subject_id, hadm_id, startdate FROM prescriptions
    WHERE contains(drug, 'Simvastatin')
), anchors AS (
    SELECT subject_id, hadm_id FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id
                                     ORDER BY startdate DESC NULLS FIRST, hadm_id DESC) AS rn
        FROM matching) WHERE rn = 1
)

, demo AS (
    SELECT n.subject_id, n.hadm_id, p.gender,
           CAST(trunc(date_diff('day', CAST(p.dob AS DATE), CAST(a.admittime AS DATE)) / 365) AS INTEGER)
               AS admission_age_years,
           a.language, a.religion, a.marital_status, a.ethnicity, a.admittime, a.dischtime
    FROM anchors n
    JOIN admissions a ON a.hadm_id = n.hadm_id AND a.subject_id = n.subject_id
    JOIN patients p ON p.subject_id = n.subject_id
), icu AS (
    SELECT hadm_id, sum(epoch_us(outtime) - epoch_us(intime)) AS micros
    FROM icustays GROUP BY hadm_id
), wards AS (
    SELECT t.hadm_id,
           string_agg(CAST(t.curr_wardid AS VARCHAR) || ' ' || coalesce('(' || t.curr_careunit || ')', ''),
                      ' | ' ORDER BY t.curr_wardid, t.curr_careunit NULLS LAST) AS all_wards
    FROM transfers t WHERE t.curr_wardid IS NOT NULL GROUP BY t.hadm_id
), summary AS (
    SELECT d.subject_id, d.hadm_id, d.gender, d.admission_age_years, d.language, d.religion,
           d.marital_status, d.ethnicity,
           CASE WHEN icu.hadm_id IS NOT NULL THEN CAST(round_even(CAST(
               (epoch_us(d.dischtime) - epoch_us(d.admittime)) / 86400000000.0 AS DECIMAL(28, 12)), 2) AS DOUBLE)
           END AS hosp_los,
           CAST(round_even(CAST(CAST(icu.micros AS DOUBLE) / 86400000000.0 AS DECIMAL(28, 12)), 2) AS DOUBLE)
               AS total_icu_los,
           coalesce(w.all_wards, '') AS all_wards
    FROM demo d LEFT JOIN icu ON icu.hadm_id = d.hadm_id LEFT JOIN wards w ON w.hadm_id = d.hadm_id
)
SELECT * FROM summary
