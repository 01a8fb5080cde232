-- Per admission and vital-sign item: latest time, value there, distinct measured rows.
WITH measured AS (
    SELECT DISTINCT row_id, hadm_id, itemid, charttime, valuenum FROM chartevents
    WHERE itemid IN (220045, 220050, 220051, 220179, 220180, 220210, 220277, 223761) AND valuenum IS NOT NULL
)
SELECT hadm_id, itemid, max(charttime) AS last_charttime,
       arg_max(valuenum, (charttime, valuenum)) AS last_value,
       count(DISTINCT row_id) AS n_values
FROM measured GROUP BY hadm_id, itemid
