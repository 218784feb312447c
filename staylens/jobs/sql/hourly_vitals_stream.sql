-- Per stay, vital group and clock hour of charttime: count, mean, min, max (one row per row_id).
WITH v AS (
    SELECT DISTINCT row_id, icustay_id, charttime, valuenum,
           CASE WHEN itemid IN (211, 220045) THEN 'heart_rate'
                WHEN itemid IN (51, 442, 455, 6701, 220179, 220050) THEN 'sbp'
                WHEN itemid IN (456, 443, 220180, 220051) THEN 'dbp'
                WHEN itemid IN (223761, 678) THEN 'temp' END AS vital
    FROM chartevents
    WHERE icustay_id IS NOT NULL AND valuenum IS NOT NULL
)
SELECT icustay_id, vital, date_trunc('hour', charttime) AS window_start,
       COUNT(*) AS readings, AVG(valuenum) AS avg_value, MIN(valuenum) AS min_value, MAX(valuenum) AS max_value
FROM v WHERE vital IS NOT NULL
GROUP BY icustay_id, vital, date_trunc('hour', charttime)
