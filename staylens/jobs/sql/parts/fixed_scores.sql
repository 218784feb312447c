-- The fixed example network: 2 * relu(age - 60) + 3 * relu(first-day heart rate - 80) + 24.
SELECT icustay_id, split, label,
       2 * greatest(0.0, CAST(features[1] AS DOUBLE) - 60) + 3 * greatest(0.0, CAST(features[9] AS DOUBLE) - 80) + 24
           AS prediction
FROM {{training_rows}} AS t
