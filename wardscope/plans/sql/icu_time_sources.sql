-- ICU time per admission from stay timestamps, stored lengths and ward movements.
WITH stays AS (
    SELECT hadm_id, CAST(sum(epoch_us(outtime) - epoch_us(intime)) AS DOUBLE) / 86400000000.0
               AS stay_days, sum(los) AS stored_days
    FROM icustays GROUP BY hadm_id
), moves AS (
    SELECT hadm_id, CAST(sum(epoch_us(outtime) - epoch_us(intime)) AS DOUBLE) / 86400000000.0
               AS transfer_days
    FROM transfers WHERE curr_careunit IS NOT NULL AND NOT contains(curr_careunit, 'NWARD')
    GROUP BY hadm_id
)
SELECT s.hadm_id, s.stay_days, s.stored_days, m.transfer_days
FROM stays s LEFT JOIN moves m ON m.hadm_id = s.hadm_id
