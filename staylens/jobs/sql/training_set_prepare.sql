-- Train and validation rows with float features and labels, split 70/30 per label decile.
SELECT * FROM {{training_rows}} AS t
