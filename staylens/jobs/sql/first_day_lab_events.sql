-- Every lab row within the first 24 hours of its admission, with its offset in hours.
SELECT l.row_id, l.hadm_id, l.itemid, l.charttime, l.valuenum, a.admittime,
       (epoch_us(l.charttime) - epoch_us(a.admittime)) / 3600000000.0 AS hours_from_admit
FROM labevents l JOIN admissions a ON l.hadm_id = a.hadm_id
WHERE l.charttime BETWEEN a.admittime AND a.admittime + INTERVAL 24 HOUR
