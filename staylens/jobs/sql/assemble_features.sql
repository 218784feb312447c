-- Float feature vector and float label per preprocessed stay.
SELECT * FROM {{assembled}} AS a
