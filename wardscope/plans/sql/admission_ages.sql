-- Both ages of each patient at each admission.
SELECT a.subject_id, a.hadm_id,
       CAST(trunc(date_diff('day', CAST(p.dob AS DATE), CAST(a.admittime AS DATE)) / 365) AS INTEGER)
           AS age_by_days,
       CAST(year(a.admittime) - year(p.dob)
            - CASE WHEN strftime(a.admittime, '%m%d%H%M%S%f') < strftime(p.dob, '%m%d%H%M%S%f')
                   THEN 1 ELSE 0 END AS INTEGER) AS calendar_age
FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
