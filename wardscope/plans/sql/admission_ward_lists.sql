-- Per admission, its ward movements as one ordered text.
SELECT hadm_id, count(*) AS n_moves,
       string_agg(CAST(curr_wardid AS VARCHAR) || ' ' || coalesce('(' || curr_careunit || ')', ''),
                  ' | ' ORDER BY curr_wardid, curr_careunit NULLS LAST) AS all_wards
FROM transfers WHERE curr_wardid IS NOT NULL GROUP BY hadm_id
