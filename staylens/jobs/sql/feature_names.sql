-- Model input names in feature-vector order: 12 numeric features, then one indicator per level.
SELECT CAST(i - 1 AS INTEGER) AS feature_index,
       ['age', 'is_male', 'num_diagnoses', 'has_diabetes', 'has_cardiac', 'avg_glucose', 'avg_lactate',
        'avg_creatinine', 'avg_heart_rate', 'avg_sbp', 'avg_dbp', 'avg_temp'][i] AS name,
       'numeric' AS kind
FROM range(1, 13) AS r(i)
UNION ALL
SELECT feature_index, indicator_name, 'indicator' FROM {{vocabulary}} AS v
