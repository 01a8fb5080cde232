-- Mean unit days and row count per care unit with an overall row.
WITH unit_time AS (
    SELECT hadm_id, curr_careunit,
           CAST(sum(epoch_us(outtime) - epoch_us(intime)) AS DOUBLE) / 86400000000.0 AS unit_days
    FROM transfers
    WHERE curr_careunit IS NOT NULL AND NOT contains(curr_careunit, 'NWARD')
    GROUP BY hadm_id, curr_careunit
)
SELECT coalesce(curr_careunit, 'All ICUs') AS curr_careunit, avg(unit_days) AS mean_days,
       count(*) AS n_rows
FROM unit_time GROUP BY ROLLUP (curr_careunit)
