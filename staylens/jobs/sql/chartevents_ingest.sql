-- One row per charted row_id whose icustay_id names a known stay.
SELECT DISTINCT c.row_id, c.subject_id, c.hadm_id, c.icustay_id, c.itemid, c.charttime, c.storetime,
       c.cgid, c.value, c.valuenum, c.valueuom, c.error
FROM chartevents c
WHERE c.icustay_id IN (SELECT icustay_id FROM icustays)
