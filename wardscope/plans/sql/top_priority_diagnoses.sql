-- Per admission, its titled diagnoses of priority 1 to 3 as one text.
SELECT d.hadm_id, count(*) AS n_items,
       string_agg(c.long_title || ' (' || d.icd9_code || ')', ', '
                  ORDER BY d.seq_num, d.icd9_code) AS diagnoses
FROM diagnoses_icd d JOIN d_icd_diagnoses c ON c.icd9_code = d.icd9_code
WHERE d.seq_num <= 3
GROUP BY d.hadm_id
