-- Deaths of each unit beside those expected from the shares of deaths among admissions alike.
WITH families(condition, weight, low, high) AS (
    VALUES (1, 1, '410', '410'), (1, 1, '412', '412'), (2, 1, '428', '428'),
           (3, 1, '441', '441'), (3, 1, '4439', '4439'), (3, 1, '7854', '7854'), (3, 1, 'V434', 'V434'),
           (4, 1, '430', '438'), (5, 1, '290', '290'),
           (6, 1, '490', '496'), (6, 1, '500', '505'), (6, 1, '5064', '5064'),
           (7, 1, '7100', '7101'), (7, 1, '7104', '7104'), (7, 1, '7140', '7142'), (7, 1, '71481', '71481'),
           (7, 1, '725', '725'), (8, 1, '531', '534'), (9, 1, '5712', '5712'), (9, 1, '5714', '5716'),
           (10, 1, '2500', '2503'), (10, 1, '2507', '2507'), (11, 2, '342', '342'), (11, 2, '3441', '3441'),
           (12, 2, '2504', '2506'), (13, 2, '582', '582'), (13, 2, '5830', '5837'), (13, 2, '585', '586'),
           (13, 2, '588', '588'), (14, 2, '140', '172'), (14, 2, '174', '195'), (14, 2, '200', '208'),
           (15, 3, '4560', '4562'), (15, 3, '5722', '5728'), (16, 6, '196', '199'), (17, 6, '042', '044')),
present AS (
    SELECT DISTINCT d.hadm_id, f.condition, f.weight
    FROM diagnoses_icd d
    JOIN families f ON length(d.icd9_code) >= length(f.low)
        AND left(d.icd9_code, length(f.low)) BETWEEN f.low AND f.high),
scores AS (
    SELECT a.hadm_id, coalesce(sum(p.weight), 0) AS score
    FROM admissions a LEFT JOIN present p USING (hadm_id) GROUP BY a.hadm_id),
units AS (SELECT hadm_id, arg_min(first_careunit, (intime, icustay_id)) AS first_careunit FROM icustays GROUP BY hadm_id),
covered AS (
    SELECT u.first_careunit, upper(p.gender) AS gender, s.score,
           year(a.admittime) - year(p.dob) - CASE WHEN (month(a.admittime), day(a.admittime), a.admittime::TIME)
               < (month(p.dob), day(p.dob), p.dob::TIME) THEN 1 ELSE 0 END AS age,
           coalesce(p.dod::DATE BETWEEN a.admittime::DATE AND a.dischtime::DATE, false)::INT AS died
    FROM admissions a JOIN patients p USING (subject_id) JOIN units u USING (hadm_id) JOIN scores s USING (hadm_id)
    WHERE a.dischtime IS NOT NULL),
risks AS (
    SELECT *, avg(died) OVER (PARTITION BY gender,
        CASE WHEN age < 18 THEN 0 WHEN age < 45 THEN 1 WHEN age < 65 THEN 2 WHEN age < 80 THEN 3 ELSE 4 END,
        CASE WHEN score = 0 THEN 0 WHEN score < 3 THEN 1 WHEN score < 5 THEN 2 ELSE 3 END) AS risk
    FROM covered)
SELECT first_careunit, count(*) AS n_admissions, sum(died)::BIGINT AS n_deaths, sum(risk) AS expected_deaths,
       CASE WHEN sum(risk) > 0 THEN sum(died) / sum(risk) END AS ratio
FROM risks GROUP BY first_careunit
