-- Days per admission and care unit from ward movements, newborn wards excluded.
WITH unit_time AS (
    SELECT hadm_id, curr_careunit,
           CAST(sum(epoch_us(outtime) - epoch_us(intime)) AS DOUBLE) / 86400000000.0 AS unit_days
    FROM transfers
    WHERE curr_careunit IS NOT NULL AND NOT contains(curr_careunit, 'NWARD')
    GROUP BY hadm_id, curr_careunit
)
SELECT * FROM unit_time
