-- Per admission and lab item: first-day count, mean, min, max and abnormal-flag count.
SELECT l.hadm_id, l.itemid, COUNT(*) AS readings, AVG(l.valuenum) AS avg_value,
       MIN(l.valuenum) AS min_value, MAX(l.valuenum) AS max_value,
       CAST(SUM(CASE WHEN l.flag = 'abnormal' THEN 1 ELSE 0 END) AS BIGINT) AS abnormal
FROM labevents l JOIN admissions a ON l.hadm_id = a.hadm_id
WHERE l.valuenum IS NOT NULL
  AND l.charttime BETWEEN a.admittime AND a.admittime + INTERVAL 24 HOUR
GROUP BY l.hadm_id, l.itemid
