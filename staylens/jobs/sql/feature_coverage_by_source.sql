-- Per stay source system and first-day mean feature: closed stays and the share with a value.
WITH f AS (SELECT * FROM {{stay_features}} AS s), l AS (
    SELECT i.dbsource, 'avg_glucose' AS feature, f.avg_glucose IS NOT NULL AS present FROM f JOIN icustays i ON f.icustay_id = i.icustay_id
    UNION ALL
    SELECT i.dbsource, 'avg_lactate' AS feature, f.avg_lactate IS NOT NULL AS present FROM f JOIN icustays i ON f.icustay_id = i.icustay_id
    UNION ALL
    SELECT i.dbsource, 'avg_creatinine' AS feature, f.avg_creatinine IS NOT NULL AS present FROM f JOIN icustays i ON f.icustay_id = i.icustay_id
    UNION ALL
    SELECT i.dbsource, 'avg_heart_rate' AS feature, f.avg_heart_rate IS NOT NULL AS present FROM f JOIN icustays i ON f.icustay_id = i.icustay_id
    UNION ALL
    SELECT i.dbsource, 'avg_sbp' AS feature, f.avg_sbp IS NOT NULL AS present FROM f JOIN icustays i ON f.icustay_id = i.icustay_id
    UNION ALL
    SELECT i.dbsource, 'avg_dbp' AS feature, f.avg_dbp IS NOT NULL AS present FROM f JOIN icustays i ON f.icustay_id = i.icustay_id
    UNION ALL
    SELECT i.dbsource, 'avg_temp' AS feature, f.avg_temp IS NOT NULL AS present FROM f JOIN icustays i ON f.icustay_id = i.icustay_id
)
SELECT dbsource, feature, COUNT(*) AS stays, AVG(CASE WHEN present THEN 1.0 ELSE 0.0 END) AS share_present
FROM l GROUP BY dbsource, feature
