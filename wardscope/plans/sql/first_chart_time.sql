-- Earliest vital-sign charting time and row count per admission.
SELECT hadm_id, min(charttime) AS first_charttime, count(*) AS n_rows
FROM chartevents WHERE itemid IN (220045, 220050, 220051, 220179, 220180, 220210, 220277, 223761) GROUP BY hadm_id
