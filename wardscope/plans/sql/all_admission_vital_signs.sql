-- Vital-sign series of every admission with hours since its first selected measurement.
SELECT c.subject_id, c.hadm_id, c.charttime, c.valuenum, c.itemid, i.label,
       (epoch_us(c.charttime) - epoch_us(min(c.charttime) OVER (PARTITION BY c.hadm_id)))
           / 3600000000.0 AS hours_since_first
FROM chartevents c JOIN d_items i ON i.itemid = c.itemid
WHERE c.itemid IN (220045, 220050, 220051, 220179, 220180, 220210, 220277, 223761)
