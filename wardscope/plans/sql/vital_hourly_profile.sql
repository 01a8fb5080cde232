-- Per admission, vital-sign item and whole hour since the first selected measurement.
WITH rows AS (
    SELECT c.subject_id, c.hadm_id, c.itemid, i.label, c.valuenum,
           (epoch_us(c.charttime) - epoch_us(min(c.charttime) OVER (PARTITION BY c.hadm_id)))
               / 3600000000.0 AS hours
    FROM chartevents c JOIN d_items i ON i.itemid = c.itemid
    WHERE c.itemid IN (220045, 220050, 220051, 220179, 220180, 220210, 220277, 223761)
)
SELECT subject_id, hadm_id, itemid, label, CAST(floor(hours) AS INTEGER) AS hour,
       count(*) AS n_rows, count(valuenum) AS n_values, min(valuenum) AS min_value,
       max(valuenum) AS max_value, avg(valuenum) AS mean_value
FROM rows GROUP BY 1, 2, 3, 4, 5
