-- Float feature vector (12 filled numeric features, then 1/0 per vocabulary level) and float label.
WITH p AS (SELECT * FROM {{preprocessed}} AS x),
v AS (SELECT * FROM {{vocabulary}} AS y),
ind AS (
    SELECT p.icustay_id,
           list(CAST(CASE WHEN (v.ci = 0 AND p.ethnicity = v.level) OR (v.ci = 1 AND p.admission_type = v.level)
                            OR (v.ci = 2 AND p.insurance = v.level) OR (v.ci = 3 AND p.marital_status = v.level)
                          THEN 1.0 ELSE 0.0 END AS FLOAT) ORDER BY v.feature_index) AS inds
    FROM p CROSS JOIN v
    GROUP BY p.icustay_id
)
SELECT p.icustay_id,
       list_concat([CAST(p.age AS FLOAT), CAST(p.is_male AS FLOAT), CAST(p.num_diagnoses AS FLOAT),
                    CAST(p.has_diabetes AS FLOAT), CAST(p.has_cardiac AS FLOAT), CAST(p.avg_glucose AS FLOAT),
                    CAST(p.avg_lactate AS FLOAT), CAST(p.avg_creatinine AS FLOAT), CAST(p.avg_heart_rate AS FLOAT),
                    CAST(p.avg_sbp AS FLOAT), CAST(p.avg_dbp AS FLOAT), CAST(p.avg_temp AS FLOAT)], ind.inds) AS features,
       CAST(p.los_hours AS FLOAT) AS label
FROM p JOIN ind ON p.icustay_id = ind.icustay_id
