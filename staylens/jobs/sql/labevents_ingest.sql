-- One row per lab row_id (copies of a row_id are identical).
SELECT DISTINCT row_id, subject_id, hadm_id, itemid, charttime, value, valuenum, valueuom, flag
FROM labevents
