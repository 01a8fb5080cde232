-- ICU stays whose stored length differs from their timestamps by more than 0.001 days.
WITH timed AS (
    SELECT icustay_id, hadm_id, los,
           (epoch_us(outtime) - epoch_us(intime)) / 86400000000.0 AS timestamp_days
    FROM icustays WHERE outtime IS NOT NULL AND los IS NOT NULL
)
SELECT *, los - timestamp_days AS difference FROM timed WHERE abs(los - timestamp_days) > 0.001
