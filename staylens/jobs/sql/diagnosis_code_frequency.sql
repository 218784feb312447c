-- Per billed dictionary code: admissions, rows, smallest titles and range flags.
WITH titles AS (
    SELECT icd9_code, MIN(short_title) AS short_title, MIN(long_title) AS long_title
    FROM d_icd_diagnoses GROUP BY icd9_code
), used AS (
    SELECT icd9_code, COUNT(DISTINCT hadm_id) AS admissions, COUNT(*) AS row_count
    FROM diagnoses_icd WHERE icd9_code IS NOT NULL GROUP BY icd9_code
)
SELECT u.icd9_code, u.admissions, u.row_count, t.short_title, t.long_title,
       COALESCE(TRY_CAST(regexp_replace(u.icd9_code, '[^0-9]', '', 'g') AS BIGINT) BETWEEN 25000 AND 25099, FALSE) AS is_diabetes,
       COALESCE(TRY_CAST(regexp_replace(u.icd9_code, '[^0-9]', '', 'g') AS BIGINT) BETWEEN 41000 AND 41499, FALSE) AS is_cardiac
FROM used u JOIN titles t ON u.icd9_code = t.icd9_code
