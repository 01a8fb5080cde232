-- Unit days per admission and care unit over distinct ward movements.
WITH moves AS (SELECT DISTINCT * FROM transfers)
SELECT hadm_id, curr_careunit,
       CAST(sum(epoch_us(outtime) - epoch_us(intime)) AS DOUBLE) / 86400000000.0 AS unit_days
FROM moves
WHERE curr_careunit IS NOT NULL AND NOT contains(curr_careunit, 'NWARD')
GROUP BY hadm_id, curr_careunit
