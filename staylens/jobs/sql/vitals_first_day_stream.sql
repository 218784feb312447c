-- First-day (inclusive 24 h from intime) pooled vital means and valued-row count per stay.
SELECT c.icustay_id,
       AVG(CASE WHEN c.itemid IN (211, 220045) THEN c.valuenum END) AS avg_heart_rate,
       AVG(CASE WHEN c.itemid IN (51, 442, 455, 6701, 220179, 220050) THEN c.valuenum END) AS avg_sbp,
       AVG(CASE WHEN c.itemid IN (456, 443, 220180, 220051) THEN c.valuenum END) AS avg_dbp,
       AVG(CASE WHEN c.itemid IN (223761, 678) THEN c.valuenum END) AS avg_temp,
       COUNT(*) AS vitals_count_24h
FROM chartevents c JOIN icustays i ON c.icustay_id = i.icustay_id
WHERE c.valuenum IS NOT NULL
  AND c.charttime BETWEEN i.intime AND i.intime + INTERVAL 24 HOUR
GROUP BY c.icustay_id
