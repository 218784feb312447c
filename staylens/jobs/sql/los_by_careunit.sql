-- Per first care unit: closed stays, label mean / min / max, shares non-positive and above 720 h.
SELECT i.first_careunit, COUNT(*) AS stays, AVG(d.los_hours) AS mean_los_hours,
       MIN(d.los_hours) AS min_los_hours, MAX(d.los_hours) AS max_los_hours,
       AVG(CASE WHEN d.los_hours <= 0 THEN 1.0 ELSE 0.0 END) AS share_not_positive,
       AVG(CASE WHEN d.los_hours > 720 THEN 1.0 ELSE 0.0 END) AS share_above_cap
FROM {{stay_durations_part}} AS d JOIN icustays i ON d.icustay_id = i.icustay_id
GROUP BY i.first_careunit
