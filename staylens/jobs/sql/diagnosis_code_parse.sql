-- Each code's ASCII digits read as an integer, with the diabetes and cardiac range flags.
WITH p AS (
    SELECT row_id, hadm_id, icd9_code,
           TRY_CAST(regexp_replace(icd9_code, '[^0-9]', '', 'g') AS BIGINT) AS code_digits
    FROM diagnoses_icd
)
SELECT row_id, hadm_id, icd9_code, code_digits,
       COALESCE(code_digits BETWEEN 25000 AND 25099, FALSE) AS is_diabetes,
       COALESCE(code_digits BETWEEN 41000 AND 41499, FALSE) AS is_cardiac
FROM p
