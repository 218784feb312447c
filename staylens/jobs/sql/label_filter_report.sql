-- Stay counts per label-filter outcome, tested in order: missing, not positive, above the cap, kept.
SELECT CASE WHEN los_hours IS NULL OR isnan(los_hours) THEN 'missing'
            WHEN los_hours <= 0 THEN 'not_positive'
            WHEN los_hours > 720 THEN 'above_cap'
            ELSE 'kept' END AS outcome,
       COUNT(*) AS stays
FROM {{stay_features}} AS sf
GROUP BY 1
