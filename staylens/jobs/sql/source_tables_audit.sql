-- Rows that break a key (extra_rows) or a reference (unmatched_rows) of the source tables.
SELECT 'patients' AS table_name, 'subject_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(subject_id) AS null_rows,
       COUNT(subject_id) - COUNT(DISTINCT subject_id) AS extra_rows, CAST(NULL AS BIGINT) AS unmatched_rows FROM patients
UNION ALL
SELECT 'admissions' AS table_name, 'hadm_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(hadm_id) AS null_rows,
       COUNT(hadm_id) - COUNT(DISTINCT hadm_id) AS extra_rows, CAST(NULL AS BIGINT) AS unmatched_rows FROM admissions
UNION ALL
SELECT 'icustays' AS table_name, 'icustay_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(icustay_id) AS null_rows,
       COUNT(icustay_id) - COUNT(DISTINCT icustay_id) AS extra_rows, CAST(NULL AS BIGINT) AS unmatched_rows FROM icustays
UNION ALL
SELECT 'd_icd_diagnoses' AS table_name, 'icd9_code' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(icd9_code) AS null_rows,
       COUNT(icd9_code) - COUNT(DISTINCT icd9_code) AS extra_rows, CAST(NULL AS BIGINT) AS unmatched_rows FROM d_icd_diagnoses
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'row_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(row_id) AS null_rows,
       COUNT(row_id) - COUNT(DISTINCT row_id) AS extra_rows, CAST(NULL AS BIGINT) AS unmatched_rows FROM diagnoses_icd
UNION ALL
SELECT 'labevents' AS table_name, 'row_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(row_id) AS null_rows,
       COUNT(row_id) - COUNT(DISTINCT row_id) AS extra_rows, CAST(NULL AS BIGINT) AS unmatched_rows FROM labevents
UNION ALL
SELECT 'chartevents' AS table_name, 'row_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(row_id) AS null_rows,
       COUNT(row_id) - COUNT(DISTINCT row_id) AS extra_rows, CAST(NULL AS BIGINT) AS unmatched_rows FROM chartevents
UNION ALL
SELECT 'admissions', 'subject_id', COUNT(*), COUNT(*) - COUNT(subject_id), NULL,
       COUNT(subject_id) FILTER (subject_id NOT IN (SELECT subject_id FROM patients WHERE subject_id IS NOT NULL)) FROM admissions
UNION ALL
SELECT 'icustays', 'subject_id', COUNT(*), COUNT(*) - COUNT(subject_id), NULL,
       COUNT(subject_id) FILTER (subject_id NOT IN (SELECT subject_id FROM patients WHERE subject_id IS NOT NULL)) FROM icustays
UNION ALL
SELECT 'icustays', 'hadm_id', COUNT(*), COUNT(*) - COUNT(hadm_id), NULL,
       COUNT(hadm_id) FILTER (hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL)) FROM icustays
UNION ALL
SELECT 'diagnoses_icd', 'hadm_id', COUNT(*), COUNT(*) - COUNT(hadm_id), NULL,
       COUNT(hadm_id) FILTER (hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL)) FROM diagnoses_icd
UNION ALL
SELECT 'labevents', 'hadm_id', COUNT(*), COUNT(*) - COUNT(hadm_id), NULL,
       COUNT(hadm_id) FILTER (hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL)) FROM labevents
UNION ALL
SELECT 'diagnoses_icd', 'icd9_code', COUNT(*), COUNT(*) - COUNT(icd9_code), NULL,
       COUNT(icd9_code) FILTER (icd9_code NOT IN (SELECT icd9_code FROM d_icd_diagnoses WHERE icd9_code IS NOT NULL)) FROM diagnoses_icd
UNION ALL
SELECT 'chartevents', 'icustay_id', COUNT(*), COUNT(*) - COUNT(icustay_id), NULL,
       COUNT(icustay_id) FILTER (icustay_id NOT IN (SELECT icustay_id FROM icustays WHERE icustay_id IS NOT NULL)) FROM chartevents
