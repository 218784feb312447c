-- First-day (inclusive 24 h from admittime) lab means and valued-result count per admission.
SELECT l.hadm_id,
       AVG(CASE WHEN l.itemid = 50983 THEN l.valuenum END) AS avg_glucose,
       AVG(CASE WHEN l.itemid = 50868 THEN l.valuenum END) AS avg_lactate,
       AVG(CASE WHEN l.itemid = 50912 THEN l.valuenum END) AS avg_creatinine,
       COUNT(*) AS lab_count_24h
FROM labevents l JOIN admissions a ON l.hadm_id = a.hadm_id
WHERE l.valuenum IS NOT NULL
  AND l.charttime BETWEEN a.admittime AND a.admittime + INTERVAL 24 HOUR
GROUP BY l.hadm_id
