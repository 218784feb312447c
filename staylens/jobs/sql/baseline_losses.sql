-- In-sample losses of predicting the overall mean and the per-admission-type mean label.
WITH p AS (SELECT * FROM {{preprocessed}} AS x),
o AS (SELECT AVG(los_hours) AS pred FROM p),
t AS (SELECT admission_type, AVG(los_hours) AS pred FROM p GROUP BY admission_type),
d AS (
    SELECT 'overall_mean' AS predictor, o.pred - p.los_hours AS d FROM p CROSS JOIN o
    UNION ALL
    SELECT 'type_mean', t.pred - p.los_hours FROM p JOIN t ON p.admission_type = t.admission_type
)
SELECT predictor, COUNT(*) AS row_count, AVG(d * d) AS mse,
       AVG(CASE WHEN abs(d) < 1 THEN d * d / 2 ELSE abs(d) - 0.5 END) AS smooth_l1,
       AVG(abs(d)) AS mae, sqrt(AVG(d * d)) AS rmse
FROM d GROUP BY predictor
