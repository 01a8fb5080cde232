-- Days on which patients were on two drugs at once, from every single day of every order.
WITH days AS (
  SELECT DISTINCT subject_id, regexp_replace(trim(lower(drug)), ' +', ' ', 'g') AS drug,
         unnest(generate_series(startdate::DATE, enddate::DATE, INTERVAL 1 DAY)) AS day
  FROM prescriptions WHERE drug IS NOT NULL AND enddate::DATE >= startdate::DATE
)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(DISTINCT subject_id) AS n_patients, count(*) AS shared_days
FROM days a JOIN days b USING (subject_id, day) WHERE a.drug < b.drug GROUP BY ALL
