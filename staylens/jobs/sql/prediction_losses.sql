-- Per split: squared, smooth L1 and absolute error of the fixed network's predictions, and RMSE.
WITH d AS (SELECT split, prediction - CAST(label AS DOUBLE) AS d FROM {{fixed_scores}} AS s WHERE prediction IS NOT NULL)
SELECT split, COUNT(*) AS row_count, AVG(d * d) AS mse,
       AVG(CASE WHEN abs(d) < 1 THEN d * d / 2 ELSE abs(d) - 0.5 END) AS smooth_l1,
       AVG(abs(d)) AS mae, sqrt(AVG(d * d)) AS rmse
FROM d GROUP BY split
