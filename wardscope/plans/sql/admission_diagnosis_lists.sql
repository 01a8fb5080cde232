-- Per admission, all titled diagnoses as one text in priority order.
SELECT d.hadm_id, count(*) AS n_items,
       string_agg(c.long_title || ' (' || d.icd9_code || ')', ' | '
                  ORDER BY d.seq_num NULLS LAST, d.icd9_code) AS all_diagnoses
FROM diagnoses_icd d JOIN d_icd_diagnoses c ON c.icd9_code = d.icd9_code
GROUP BY d.hadm_id
