-- Per stay-feature column: rows, missing rows (NULL, or NaN for DOUBLE), flag and share.
WITH sf AS (SELECT * FROM {{stay_features}} AS s), c AS (
    SELECT 'icustay_id' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN icustay_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'subject_id' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'hadm_id' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN hadm_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'los_hours' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN los_hours IS NULL OR isnan(los_hours) THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'age' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN age IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'is_male' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN is_male IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'ethnicity' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN ethnicity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'admission_type' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN admission_type IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'insurance' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN insurance IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'marital_status' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN marital_status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'num_diagnoses' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN num_diagnoses IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'has_diabetes' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN has_diabetes IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'has_cardiac' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN has_cardiac IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'avg_glucose' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN avg_glucose IS NULL OR isnan(avg_glucose) THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'avg_lactate' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN avg_lactate IS NULL OR isnan(avg_lactate) THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'avg_creatinine' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN avg_creatinine IS NULL OR isnan(avg_creatinine) THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'avg_heart_rate' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN avg_heart_rate IS NULL OR isnan(avg_heart_rate) THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'avg_sbp' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN avg_sbp IS NULL OR isnan(avg_sbp) THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'avg_dbp' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN avg_dbp IS NULL OR isnan(avg_dbp) THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
UNION ALL
    SELECT 'avg_temp' AS column_name, COUNT(*) AS row_count,
           CAST(SUM(CASE WHEN avg_temp IS NULL OR isnan(avg_temp) THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM sf
)
SELECT column_name, row_count, missing, missing > 0 AS has_missing, missing / row_count AS missing_share FROM c
