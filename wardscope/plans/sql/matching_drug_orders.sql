-- Orders whose drug contains Simvastatin, case-sensitive.
SELECT row_id, subject_id, hadm_id, startdate, drug FROM prescriptions
WHERE contains(drug, 'Simvastatin')
