-- Every ICU stay flagged when the patient's death lies in it, padded by 6 hours.
SELECT i.icustay_id, i.hadm_id, i.subject_id,
       coalesce(p.dod BETWEEN i.intime - INTERVAL 6 HOUR AND i.outtime + INTERVAL 6 HOUR, false)
           AS died_in_stay
FROM icustays i LEFT JOIN patients p ON p.subject_id = i.subject_id
