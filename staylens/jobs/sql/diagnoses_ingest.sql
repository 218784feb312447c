-- Diagnosis rows with dictionary membership and repeat-within-admission flags.
SELECT d.row_id, d.subject_id, d.hadm_id, d.seq_num, d.icd9_code,
       d.icd9_code IS NOT NULL AND d.icd9_code IN (SELECT icd9_code FROM d_icd_diagnoses) AS in_dictionary,
       COALESCE(d.icd9_code IS NOT NULL AND row_number() OVER (
           PARTITION BY d.hadm_id, d.icd9_code
           ORDER BY d.seq_num NULLS LAST, d.row_id) > 1, FALSE) AS repeat_in_admission
FROM diagnoses_icd d
