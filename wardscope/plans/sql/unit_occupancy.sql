-- Distinct patients in each care unit at every full hour.
WITH moves AS (
    SELECT DISTINCT curr_careunit, subject_id, intime, outtime FROM transfers
    WHERE outtime > intime AND NOT contains(curr_careunit, 'NWARD')),
hours AS (
    SELECT curr_careunit, subject_id, intime, outtime,
           unnest(range(date_trunc('hour', intime), outtime, INTERVAL 1 HOUR)) AS hour
    FROM moves)
SELECT curr_careunit, hour, count(DISTINCT subject_id) AS n_patients
FROM hours WHERE hour >= intime AND hour < outtime
GROUP BY curr_careunit, hour
