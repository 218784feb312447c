-- Per numeric feature over label-filtered stays: mean fill value, missing and present rows.
WITH kept AS (
    SELECT * FROM {{stay_features}} AS sf
    WHERE los_hours IS NOT NULL AND NOT isnan(los_hours) AND los_hours > 0 AND los_hours <= 720
)
    SELECT 'age' AS column_name, avg(CAST(age AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(age) AS missing_rows, COUNT(age) AS present_rows FROM kept
UNION ALL
    SELECT 'is_male' AS column_name, avg(CAST(is_male AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(is_male) AS missing_rows, COUNT(is_male) AS present_rows FROM kept
UNION ALL
    SELECT 'num_diagnoses' AS column_name, avg(CAST(num_diagnoses AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(num_diagnoses) AS missing_rows, COUNT(num_diagnoses) AS present_rows FROM kept
UNION ALL
    SELECT 'has_diabetes' AS column_name, avg(CAST(has_diabetes AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(has_diabetes) AS missing_rows, COUNT(has_diabetes) AS present_rows FROM kept
UNION ALL
    SELECT 'has_cardiac' AS column_name, avg(CAST(has_cardiac AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(has_cardiac) AS missing_rows, COUNT(has_cardiac) AS present_rows FROM kept
UNION ALL
    SELECT 'avg_glucose' AS column_name, avg(CAST(avg_glucose AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(avg_glucose) AS missing_rows, COUNT(avg_glucose) AS present_rows FROM kept
UNION ALL
    SELECT 'avg_lactate' AS column_name, avg(CAST(avg_lactate AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(avg_lactate) AS missing_rows, COUNT(avg_lactate) AS present_rows FROM kept
UNION ALL
    SELECT 'avg_creatinine' AS column_name, avg(CAST(avg_creatinine AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(avg_creatinine) AS missing_rows, COUNT(avg_creatinine) AS present_rows FROM kept
UNION ALL
    SELECT 'avg_heart_rate' AS column_name, avg(CAST(avg_heart_rate AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(avg_heart_rate) AS missing_rows, COUNT(avg_heart_rate) AS present_rows FROM kept
UNION ALL
    SELECT 'avg_sbp' AS column_name, avg(CAST(avg_sbp AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(avg_sbp) AS missing_rows, COUNT(avg_sbp) AS present_rows FROM kept
UNION ALL
    SELECT 'avg_dbp' AS column_name, avg(CAST(avg_dbp AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(avg_dbp) AS missing_rows, COUNT(avg_dbp) AS present_rows FROM kept
UNION ALL
    SELECT 'avg_temp' AS column_name, avg(CAST(avg_temp AS DOUBLE)) AS fill_value,
           COUNT(*) - COUNT(avg_temp) AS missing_rows, COUNT(avg_temp) AS present_rows FROM kept
