-- Per admission, its distinct drug names as one sorted text.
SELECT hadm_id, count(*) AS n_drugs, string_agg(drug, ' | ' ORDER BY drug) AS all_drugs
FROM (SELECT DISTINCT hadm_id, drug FROM prescriptions WHERE drug IS NOT NULL)
GROUP BY hadm_id
