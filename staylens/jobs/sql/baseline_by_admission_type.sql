-- Per admission type: stays, mean label, in-sample RMSE of the type mean, share of all stays.
SELECT admission_type, COUNT(*) AS stays, AVG(los_hours) AS mean_los_hours,
       stddev_pop(los_hours) AS rmse_type_mean,
       COUNT(*) / (SELECT COUNT(*) FROM {{preprocessed}} AS q) AS share
FROM {{preprocessed}} AS p
GROUP BY admission_type
