-- ICU stays followed by the next stay of the same admission within 48 hours.
WITH paired AS (
    SELECT subject_id, hadm_id, icustay_id, first_careunit, outtime,
           lead(icustay_id) OVER w AS next_icustay_id,
           lead(first_careunit) OVER w AS next_careunit,
           lead(intime) OVER w AS next_intime
    FROM icustays
    WINDOW w AS (PARTITION BY hadm_id ORDER BY intime, icustay_id)
)
SELECT *, (epoch_us(next_intime) - epoch_us(outtime)) / 3600000000.0 AS gap_hours
FROM paired
WHERE next_icustay_id IS NOT NULL
  AND (epoch_us(next_intime) - epoch_us(outtime)) / 3600000000.0 <= 48
