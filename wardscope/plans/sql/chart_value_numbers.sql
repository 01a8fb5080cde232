-- Each chart value's text read as a decimal number, or null.
SELECT row_id, itemid, value,
       CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(value AS DOUBLE) END AS value_number
FROM chartevents
