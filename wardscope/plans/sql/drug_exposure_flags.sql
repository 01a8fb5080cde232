-- Every admission flagged when an order names Simvastatin.
SELECT subject_id, hadm_id,
       hadm_id IN (SELECT hadm_id FROM prescriptions WHERE contains(drug, 'Simvastatin')) AS exposed
FROM admissions
