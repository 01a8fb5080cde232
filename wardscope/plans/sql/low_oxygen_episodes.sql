-- Runs of successive measured times with an oxygen saturation below 90.
WITH points AS (
    SELECT hadm_id, charttime, min(valuenum) AS value
    FROM chartevents WHERE itemid = 220277 AND valuenum > 0 AND valuenum <= 100
    GROUP BY hadm_id, charttime),
numbered AS (
    SELECT *, lead(charttime) OVER w AS next_time,
           row_number() OVER w - row_number() OVER (PARTITION BY hadm_id, value < 90 ORDER BY charttime) AS run
    FROM points WINDOW w AS (PARTITION BY hadm_id ORDER BY charttime))
SELECT hadm_id, min(charttime) AS start_time, arg_max_null(next_time, charttime) AS end_time,
       (epoch_us(arg_max_null(next_time, charttime)) - epoch_us(min(charttime))) / 3600000000.0 AS hours,
       count(*) AS n_times, min(value) AS lowest_value
FROM numbered WHERE value < 90
GROUP BY hadm_id, run
