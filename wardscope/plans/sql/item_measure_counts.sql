-- Measured values per admission and item label of the vital-sign category.
SELECT c.hadm_id, i.label, count(c.valuenum) AS n_values
FROM chartevents c JOIN d_items i ON i.itemid = c.itemid
WHERE i.category = 'Routine Vital Signs'
GROUP BY c.hadm_id, i.label
