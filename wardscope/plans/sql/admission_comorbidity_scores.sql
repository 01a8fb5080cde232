-- Number of Charlson conditions of every admission and the sum of their weights.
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
        AND left(d.icd9_code, length(f.low)) BETWEEN f.low AND f.high)
SELECT a.subject_id, a.hadm_id, count(p.condition)::INT AS n_conditions, coalesce(sum(p.weight), 0)::INT AS score
FROM admissions a LEFT JOIN present p USING (hadm_id)
GROUP BY a.subject_id, a.hadm_id
