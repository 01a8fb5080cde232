-- One row per distinct row id of labelled vital-sign charting.
SELECT DISTINCT c.row_id, c.subject_id, c.hadm_id, c.charttime, c.valuenum, c.itemid, i.label
FROM chartevents c JOIN d_items i ON i.itemid = c.itemid
WHERE c.itemid IN (220045, 220050, 220051, 220179, 220180, 220210, 220277, 223761)
