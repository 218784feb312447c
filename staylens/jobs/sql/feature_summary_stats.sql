-- Count, mean, sample standard deviation and range of the label and numeric features after preprocessing.
WITH p AS (SELECT * FROM {{preprocessed}} AS x)
    SELECT 'los_hours' AS column_name, COUNT(los_hours) AS value_count, AVG(CAST(los_hours AS DOUBLE)) AS mean,
           CASE WHEN COUNT(los_hours) >= 2 THEN stddev_samp(CAST(los_hours AS DOUBLE)) END AS stddev,
           MIN(CAST(los_hours AS DOUBLE)) AS min_value, MAX(CAST(los_hours AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'age' AS column_name, COUNT(age) AS value_count, AVG(CAST(age AS DOUBLE)) AS mean,
           CASE WHEN COUNT(age) >= 2 THEN stddev_samp(CAST(age AS DOUBLE)) END AS stddev,
           MIN(CAST(age AS DOUBLE)) AS min_value, MAX(CAST(age AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'is_male' AS column_name, COUNT(is_male) AS value_count, AVG(CAST(is_male AS DOUBLE)) AS mean,
           CASE WHEN COUNT(is_male) >= 2 THEN stddev_samp(CAST(is_male AS DOUBLE)) END AS stddev,
           MIN(CAST(is_male AS DOUBLE)) AS min_value, MAX(CAST(is_male AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'num_diagnoses' AS column_name, COUNT(num_diagnoses) AS value_count, AVG(CAST(num_diagnoses AS DOUBLE)) AS mean,
           CASE WHEN COUNT(num_diagnoses) >= 2 THEN stddev_samp(CAST(num_diagnoses AS DOUBLE)) END AS stddev,
           MIN(CAST(num_diagnoses AS DOUBLE)) AS min_value, MAX(CAST(num_diagnoses AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'has_diabetes' AS column_name, COUNT(has_diabetes) AS value_count, AVG(CAST(has_diabetes AS DOUBLE)) AS mean,
           CASE WHEN COUNT(has_diabetes) >= 2 THEN stddev_samp(CAST(has_diabetes AS DOUBLE)) END AS stddev,
           MIN(CAST(has_diabetes AS DOUBLE)) AS min_value, MAX(CAST(has_diabetes AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'has_cardiac' AS column_name, COUNT(has_cardiac) AS value_count, AVG(CAST(has_cardiac AS DOUBLE)) AS mean,
           CASE WHEN COUNT(has_cardiac) >= 2 THEN stddev_samp(CAST(has_cardiac AS DOUBLE)) END AS stddev,
           MIN(CAST(has_cardiac AS DOUBLE)) AS min_value, MAX(CAST(has_cardiac AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'avg_glucose' AS column_name, COUNT(avg_glucose) AS value_count, AVG(CAST(avg_glucose AS DOUBLE)) AS mean,
           CASE WHEN COUNT(avg_glucose) >= 2 THEN stddev_samp(CAST(avg_glucose AS DOUBLE)) END AS stddev,
           MIN(CAST(avg_glucose AS DOUBLE)) AS min_value, MAX(CAST(avg_glucose AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'avg_lactate' AS column_name, COUNT(avg_lactate) AS value_count, AVG(CAST(avg_lactate AS DOUBLE)) AS mean,
           CASE WHEN COUNT(avg_lactate) >= 2 THEN stddev_samp(CAST(avg_lactate AS DOUBLE)) END AS stddev,
           MIN(CAST(avg_lactate AS DOUBLE)) AS min_value, MAX(CAST(avg_lactate AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'avg_creatinine' AS column_name, COUNT(avg_creatinine) AS value_count, AVG(CAST(avg_creatinine AS DOUBLE)) AS mean,
           CASE WHEN COUNT(avg_creatinine) >= 2 THEN stddev_samp(CAST(avg_creatinine AS DOUBLE)) END AS stddev,
           MIN(CAST(avg_creatinine AS DOUBLE)) AS min_value, MAX(CAST(avg_creatinine AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'avg_heart_rate' AS column_name, COUNT(avg_heart_rate) AS value_count, AVG(CAST(avg_heart_rate AS DOUBLE)) AS mean,
           CASE WHEN COUNT(avg_heart_rate) >= 2 THEN stddev_samp(CAST(avg_heart_rate AS DOUBLE)) END AS stddev,
           MIN(CAST(avg_heart_rate AS DOUBLE)) AS min_value, MAX(CAST(avg_heart_rate AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'avg_sbp' AS column_name, COUNT(avg_sbp) AS value_count, AVG(CAST(avg_sbp AS DOUBLE)) AS mean,
           CASE WHEN COUNT(avg_sbp) >= 2 THEN stddev_samp(CAST(avg_sbp AS DOUBLE)) END AS stddev,
           MIN(CAST(avg_sbp AS DOUBLE)) AS min_value, MAX(CAST(avg_sbp AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'avg_dbp' AS column_name, COUNT(avg_dbp) AS value_count, AVG(CAST(avg_dbp AS DOUBLE)) AS mean,
           CASE WHEN COUNT(avg_dbp) >= 2 THEN stddev_samp(CAST(avg_dbp AS DOUBLE)) END AS stddev,
           MIN(CAST(avg_dbp AS DOUBLE)) AS min_value, MAX(CAST(avg_dbp AS DOUBLE)) AS max_value FROM p
UNION ALL
    SELECT 'avg_temp' AS column_name, COUNT(avg_temp) AS value_count, AVG(CAST(avg_temp AS DOUBLE)) AS mean,
           CASE WHEN COUNT(avg_temp) >= 2 THEN stddev_samp(CAST(avg_temp AS DOUBLE)) END AS stddev,
           MIN(CAST(avg_temp AS DOUBLE)) AS min_value, MAX(CAST(avg_temp AS DOUBLE)) AS max_value FROM p
