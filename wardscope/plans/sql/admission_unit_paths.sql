-- Per admission: its care units in movement order, consecutive movements in the
-- same unit merged into one step, and the number of steps.
WITH moves AS (
    SELECT hadm_id, row_id, intime, curr_careunit,
           lead(curr_careunit) OVER (PARTITION BY hadm_id ORDER BY intime, row_id) AS next_unit
    FROM transfers
    WHERE curr_careunit IS NOT NULL
)
SELECT hadm_id, count(*) AS n_units,
       string_agg(curr_careunit, ' > ' ORDER BY intime, row_id) AS unit_path
FROM moves
WHERE next_unit IS NULL OR next_unit <> curr_careunit
GROUP BY hadm_id
