-- Each preprocessed stay's label decile bin.
SELECT icustay_id, los_hours, bin FROM {{binned}} AS b
