-- Per stay and item: first-day count, mean, min, max and first time of valued rows.
SELECT c.icustay_id, c.itemid, COUNT(*) AS readings, AVG(c.valuenum) AS avg_value,
       MIN(c.valuenum) AS min_value, MAX(c.valuenum) AS max_value, MIN(c.charttime) AS first_charttime
FROM chartevents c JOIN icustays i ON c.icustay_id = i.icustay_id
WHERE c.valuenum IS NOT NULL
  AND c.charttime BETWEEN i.intime AND i.intime + INTERVAL 24 HOUR
GROUP BY c.icustay_id, c.itemid
