-- Every event with a time, once, numbered within its patient.
WITH events AS (
  SELECT 'birth' AS event_type, subject_id AS source_id, subject_id, NULL::BIGINT AS hadm_id, dob AS event_time,
         NULL::VARCHAR AS code, NULL::DOUBLE AS value_number, NULL::VARCHAR AS value_text FROM patients
  UNION SELECT 'death', subject_id, subject_id, NULL, dod, NULL, NULL, NULL FROM patients
  UNION SELECT 'admission', hadm_id, subject_id, hadm_id, admittime, admission_type, NULL, NULL FROM admissions
  UNION SELECT 'discharge', hadm_id, subject_id, hadm_id, dischtime, NULL, NULL, NULL FROM admissions
  UNION SELECT 'icu_in', icustay_id, subject_id, hadm_id, intime, first_careunit, NULL, NULL FROM icustays
  UNION SELECT 'icu_out', icustay_id, subject_id, hadm_id, outtime, last_careunit, NULL, NULL FROM icustays
  UNION SELECT 'transfer', row_id, subject_id, hadm_id, intime, curr_careunit, NULL, NULL FROM transfers
  UNION SELECT 'drug_start', row_id, subject_id, hadm_id, startdate, drug, NULL, NULL FROM prescriptions
  UNION SELECT 'drug_end', row_id, subject_id, hadm_id, enddate, drug, NULL, NULL FROM prescriptions
  UNION SELECT 'measurement', row_id, subject_id, hadm_id, charttime, itemid::VARCHAR, valuenum, value FROM chartevents
  UNION SELECT 'diagnosis', d.row_id, d.subject_id, d.hadm_id, a.dischtime, d.icd9_code, NULL, NULL
  FROM diagnoses_icd d JOIN admissions a USING (hadm_id)
)
SELECT event_type, source_id, subject_id, hadm_id,
       row_number() OVER (PARTITION BY subject_id ORDER BY event_time, event_type, source_id) AS position,
       event_time, code, value_number, value_text
FROM events WHERE event_time IS NOT NULL
