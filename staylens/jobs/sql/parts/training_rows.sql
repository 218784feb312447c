-- Model-ready rows: split, label bin, float label and feature vector.
SELECT s.icustay_id, s.split, s.bin, a.label, a.features
FROM {{split}} AS s JOIN {{assembled}} AS a ON s.icustay_id = a.icustay_id
