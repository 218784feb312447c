-- Label-filtered stays with exact-median numeric fills (as DOUBLE) and 'Unknown' categories.
WITH kept AS (
    SELECT * FROM {{stay_features}} AS sf
    WHERE los_hours IS NOT NULL AND NOT isnan(los_hours) AND los_hours > 0 AND los_hours <= 720
), m AS (
    SELECT median(CAST(age AS DOUBLE)) AS age, median(CAST(is_male AS DOUBLE)) AS is_male,
           median(CAST(num_diagnoses AS DOUBLE)) AS num_diagnoses, median(CAST(has_diabetes AS DOUBLE)) AS has_diabetes,
           median(CAST(has_cardiac AS DOUBLE)) AS has_cardiac, median(avg_glucose) AS avg_glucose,
           median(avg_lactate) AS avg_lactate, median(avg_creatinine) AS avg_creatinine,
           median(avg_heart_rate) AS avg_heart_rate, median(avg_sbp) AS avg_sbp, median(avg_dbp) AS avg_dbp,
           median(avg_temp) AS avg_temp
    FROM kept
)
SELECT k.icustay_id, k.subject_id, k.hadm_id, k.los_hours,
       COALESCE(CAST(k.age AS DOUBLE), m.age) AS age, COALESCE(CAST(k.is_male AS DOUBLE), m.is_male) AS is_male,
       COALESCE(k.ethnicity, 'Unknown') AS ethnicity, COALESCE(k.admission_type, 'Unknown') AS admission_type,
       COALESCE(k.insurance, 'Unknown') AS insurance, COALESCE(k.marital_status, 'Unknown') AS marital_status,
       COALESCE(CAST(k.num_diagnoses AS DOUBLE), m.num_diagnoses) AS num_diagnoses,
       COALESCE(CAST(k.has_diabetes AS DOUBLE), m.has_diabetes) AS has_diabetes,
       COALESCE(CAST(k.has_cardiac AS DOUBLE), m.has_cardiac) AS has_cardiac,
       COALESCE(k.avg_glucose, m.avg_glucose) AS avg_glucose, COALESCE(k.avg_lactate, m.avg_lactate) AS avg_lactate,
       COALESCE(k.avg_creatinine, m.avg_creatinine) AS avg_creatinine,
       COALESCE(k.avg_heart_rate, m.avg_heart_rate) AS avg_heart_rate, COALESCE(k.avg_sbp, m.avg_sbp) AS avg_sbp,
       COALESCE(k.avg_dbp, m.avg_dbp) AS avg_dbp, COALESCE(k.avg_temp, m.avg_temp) AS avg_temp
FROM kept k CROSS JOIN m
