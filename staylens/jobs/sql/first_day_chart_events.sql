-- Every charted row within the first 24 hours of its ICU stay, with its offset in hours.
SELECT c.row_id, c.icustay_id, c.itemid, c.charttime, c.valuenum, i.intime,
       (epoch_us(c.charttime) - epoch_us(i.intime)) / 3600000000.0 AS hours_from_intime
FROM chartevents c JOIN icustays i ON c.icustay_id = i.icustay_id
WHERE c.charttime BETWEEN i.intime AND i.intime + INTERVAL 24 HOUR
